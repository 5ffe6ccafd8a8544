"""End-to-end workflow: split, train, evaluate and predict."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from mienframe import storage
from mienframe.defaults import CLASS_NAMES, N_CLASSES
from mienframe.functions.expressions import named
from mienframe.functions.pixels import decode_pixels
from mienframe.operators.scoring import predict, score_images
from mienframe.operators.sizing import repartition_small_scan
from mienframe.plans.evaluate import evaluate_model
from mienframe.plans.runs import Settings
from mienframe.plans.split import INPUT_RECORD, split_dataset
from mienframe.plans.train import IMAGE_SETTINGS, train_classifier
from mienframe.sources import csv
from mienframe.sources.checkpoints import SavedModel

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workflow:
    """A resumable pipeline whose stages share data only through files in ``output/<stage>``.

    Each completed stage writes a marker file, so a rerun resumes at the first incomplete stage.
    Training also resumes from its last completed epoch.

    Rows keep their input position through all stages, so the model does not depend on how the
    cluster partitions the split files. Those files contain every row twice, so they are gzipped
    unless ``compress`` is false.
    """

    input_csv: str
    backbone: str
    output: str
    settings: Settings = IMAGE_SETTINGS
    finetune: bool = False
    class_names: dict[int, str] = field(default_factory=CLASS_NAMES.copy)
    n_classes: int = N_CLASSES
    compress: bool = True

    def run(self, spark: SparkSession) -> DataFrame:
        """Run the pending stages and return a prediction for every valid row.

        Each result includes ``label``, ``split`` and the non-pixel input columns in ``record``.
        """
        self._claim_output(spark)
        for stage in (self.split, self.train, self.evaluate, self.predict):
            marker_path = f"{self.output}/finished/{stage.__name__}"
            if storage.exists(spark, marker_path):
                log.info("stage %s is already finished", stage.__name__)
            else:
                stage(spark)
                storage.write_bytes(spark, marker_path, b"")
        return spark.read.parquet(storage.escape_glob(f"{self.output}/predict"))

    def split(self, spark: SparkSession) -> None:
        folder = f"{self.output}/split"
        seed = self.settings.seed
        split_dataset(
            spark,
            self.input_csv,
            folder,
            seed=seed,
            n_classes=self.n_classes,
            numbered=True,
            compress=self.compress,
        )

    def train(self, spark: SparkSession) -> None:
        split_paths = self._split_summary(spark)["outputs"]
        train_classifier(
            spark,
            split_paths["train"],
            split_paths["val"],
            self.backbone,
            f"{self.output}/train",
            self.settings,
            finetune=self.finetune,
            resumable=True,
            n_classes=self.n_classes,
            id_column=INPUT_RECORD,
        )

    def evaluate(self, spark: SparkSession) -> None:
        test_csv = self._split_summary(spark)["outputs"]["test"]
        history_path = f"{self.output}/train/history.parquet"
        evaluate_model(
            spark, test_csv, self._model(spark), f"{self.output}/evaluate", history_path
        )

    def predict(self, spark: SparkSession) -> None:
        summary = self._split_summary(spark)
        df = csv.read_csv(spark, summary["outputs"]["combined"])
        roles = summary["columns"]
        record_columns = [named(name) for name in df.columns if name != roles["pixels"]]
        records = repartition_small_scan(df).select(
            struct(*record_columns).alias("record"),
            named(roles["label"]).cast("int").alias("label"),
            col("split").alias("split"),
            decode_pixels(named(roles["pixels"])).alias("image"),
        )
        model = self._model(spark)
        scored_df = score_images(
            records, model.load(spark), image_size=model.image_size
        )
        predictions = predict(scored_df, self.class_names).drop("image", "logits")
        storage.write_table(predictions, f"{self.output}/predict")

    def _split_summary(self, spark: SparkSession) -> dict:
        return storage.read_json(spark, f"{self.output}/split/summary.json")

    def _model(self, spark: SparkSession) -> SavedModel:
        checkpoint = f"{self.output}/train/best.parquet"
        if not storage.exists(spark, checkpoint):
            log.warning("No epoch got a validation row right; using the last model.")
            checkpoint = f"{self.output}/train/last.parquet"
        model_dims = self.n_classes, self.settings.image_size
        return SavedModel(
            checkpoint, self.backbone, None, self.class_names, *model_dims
        )

    def _claim_output(self, spark: SparkSession) -> None:
        """Save the workflow arguments on the first run, and raise if they differ on a rerun."""
        path = f"{self.output}/workflow.json"
        ignored_fields = "output", "compress"
        arguments = {
            name: repr(value)
            for name, value in vars(self).items()
            if name not in ignored_fields
        }
        if not storage.exists(spark, path):
            storage.require_path(spark, self.input_csv, "CSV")
            storage.require_path(spark, self.backbone, "Backbone")
            storage.write_json(spark, path, arguments)
        elif storage.read_json(spark, path) != arguments:
            raise ValueError(
                f"{self.output} belongs to a workflow with other arguments."
            )
