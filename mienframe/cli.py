"""Command-line interface. Run with ``python -m mienframe <job> ...`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from mienframe import storage
from mienframe.defaults import CLASS_NAMES, IMAGE_SIZE, SEED, SPLIT_FRACTIONS
from mienframe.operators.sampling import SAMPLERS
from mienframe.plans import evaluate, ingest, predict, split, train
from mienframe.plans.runs import Settings
from mienframe.plans.workflow import Workflow
from mienframe.session import build_session
from mienframe.sources.checkpoints import SavedModel

_MAX_DISPLAY_ROWS = 50


def _build_settings(options: argparse.Namespace) -> Settings:
    return Settings(
        **{field.name: getattr(options, field.name) for field in fields(Settings)}
    )


def _model(options: argparse.Namespace) -> SavedModel:
    class_names = dict(enumerate(options.classes))
    checkpoint_args = options.checkpoint, options.backbone, options.name
    return SavedModel(
        *checkpoint_args, class_names, len(class_names), options.image_size
    )


def _run_split(spark: SparkSession, options: argparse.Namespace) -> None:
    """Split a labelled CSV into stratified train, validation and test files."""
    split.split_dataset(
        spark,
        options.input,
        options.output,
        tuple(options.shares),
        options.seed,
        strict=options.strict,
        shuffle=options.shuffle,
        compress=options.compress,
    )
    print(storage.read_bytes(spark, f"{options.output}/summary.json").decode(), end="")


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of CSV files of any dialect into one typed sample table."""
    result = ingest.load_samples(
        spark, options.input, options.output, options.side, rgb=not options.grey
    )
    print(json.dumps({name: df.count() for name, df in result._asdict().items()}))


def _run_train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a classifier from split CSV files."""
    run = train.train_classifier(
        spark,
        options.train_csv,
        options.val_csv,
        options.backbone,
        options.output,
        _build_settings(options),
        finetune=options.finetune,
        resumable=options.resumable,
        strict=options.strict,
        n_classes=None if options.infer_classes else len(options.classes),
    )
    run.stored_history().drop("head").show(len(run.history))


def _run_evaluate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report a saved model's loss, accuracy and confusion matrix on a test CSV."""
    result = evaluate.evaluate_model(
        spark, options.test_csv, _model(options), options.output, options.history
    )
    result.metrics.show()
    matrix = result.confusion.groupBy("label", "true_name").pivot(
        "pred_name", options.classes
    )
    matrix.sum("n").orderBy("label").show(len(options.classes))
    result.samples.orderBy("sample_no").show()


def _run_predict_images(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run inference on an image file or on every image in a folder."""
    predictions_df = predict.predict_images(
        spark, options.input, _model(options), options.output, options.annotate
    )
    predictions_df.select("path", "status", "caption").orderBy("path").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _run_predict_rows(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run inference on the records at the given positions in a test CSV."""
    predictions_df = predict.predict_rows(
        spark,
        options.positions,
        options.test_csv,
        _model(options),
        previews=options.draw,
    )
    display_df = predictions_df.orderBy("request_id").select("pos", "status", "caption")
    display_df.show(len(options.positions), truncate=False)


def _run_workflow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Split, train, evaluate and predict, resuming after the last completed stage."""
    class_names = dict(enumerate(options.classes))
    paths = options.input, options.backbone, options.output
    Workflow(
        *paths,
        _build_settings(options),
        options.finetune,
        class_names,
        len(class_names),
    ).run(spark)
    spark.read.parquet(storage.escape_glob(f"{options.output}/evaluate/metrics")).show()


def _add_network_args(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--backbone", required=required, help="table of layers, or an ONNX file"
    )
    class_names = list(CLASS_NAMES.values())
    parser.add_argument(
        "--classes", nargs="+", default=class_names, help="class names, from class 0"
    )


def _add_model_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="saved head, network or ONNX file"
    )
    parser.add_argument("--name", help="which checkpoint, if the path holds several")
    parser.add_argument(
        "--image-size", type=int, default=IMAGE_SIZE, help="as in training"
    )
    _add_network_args(parser, required=False)


def _add_training_args(parser: argparse.ArgumentParser) -> None:
    _add_network_args(parser, required=True)
    parser.add_argument(
        "--finetune", action="store_true", help="train the backbone too"
    )
    parser.add_argument("--epochs", type=int, help="default: %(default)s")
    parser.add_argument(
        "--stop-accuracy", type=float, help="stop at this validation percentage"
    )
    parser.add_argument(
        "--sampler", choices=list(SAMPLERS), help="default: %(default)s"
    )
    parser.add_argument("--steps-per-epoch", type=int, help="default: %(default)s")
    parser.add_argument(
        "--batch-size", type=int, help="rows per step, instead of steps per epoch"
    )
    parser.add_argument(
        "--image-size", type=int, help="side that the network sees: %(default)s"
    )
    parser.add_argument(
        "--rate", type=float, help="the head's learning rate; default: %(default)s"
    )
    parser.add_argument("--backbone-rate", type=float, help="default: %(default)s")
    parser.add_argument("--decay", type=float, help="default: %(default)s")
    parser.add_argument("--seed", type=int, help="default: %(default)s")
    parser.set_defaults(**vars(train.IMAGE_SETTINGS))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mienframe")
    parser.add_argument(
        "--log-level", default="ERROR", help="of Spark; default: %(default)s"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, handler, *path_args: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(action=handler)
        for path_arg in path_args:
            command.add_argument(path_arg)
        return command

    command = add_command("split", _run_split, "input", "output")
    command.add_argument("--shares", type=float, nargs=3, default=SPLIT_FRACTIONS)
    command.add_argument(
        "--compress", action="store_true", help="write the CSV parts with gzip"
    )
    command.add_argument("--seed", type=int, default=SEED)
    command.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining"
    )
    command.add_argument(
        "--shuffle", action="store_true", help="write rows in random order"
    )

    command = add_command("load", _run_load, "input", "output")
    command.add_argument(
        "--side", type=int, help="image side; default: from each first record"
    )
    command.add_argument(
        "--grey", action="store_true", help="keep images in one channel"
    )

    command = add_command("train", _run_train, "train_csv", "val_csv", "output")
    _add_training_args(command)
    command.add_argument(
        "--infer-classes", action="store_true", help="count those of train_csv"
    )
    command.add_argument(
        "--resumable", action="store_true", help="go on from any stored state"
    )
    command.add_argument(
        "--strict", action="store_true", help="fail instead of skipping bad rows"
    )

    command = add_command("evaluate", _run_evaluate, "test_csv", "output")
    _add_model_args(command)
    command.add_argument(
        "--history", help="history to draw; default: the one in the output folder"
    )

    command = add_command("predict-images", _run_predict_images, "input", "output")
    _add_model_args(command)
    command.add_argument(
        "--annotate", action="store_true", help="also write captioned copies"
    )

    command = add_command("predict-rows", _run_predict_rows, "test_csv")
    command.add_argument(
        "positions", type=int, nargs="+", help="negative ones count from the end"
    )
    _add_model_args(command)
    command.add_argument(
        "--draw", metavar="FOLDER", help="also write captioned previews there"
    )

    _add_training_args(add_command("workflow", _run_workflow, "input", "output"))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("mienframe").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = build_session()
        spark.sparkContext.setLogLevel(options.log_level)
    options.action(spark, options)
