"""Train on images, resampling and re-augmenting the data every epoch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mienframe import storage
from mienframe.defaults import N_CLASSES
from mienframe.functions.augmentation import sample_augmentation, augment_image
from mienframe.functions.images import resize_and_center_crop
from mienframe.models.backbone import Backbone
from mienframe.models.classifier import Classifier, Network, count_outputs
from mienframe.models.head import Head
from mienframe.operators.gradients import Probe, measure
from mienframe.operators.sampling import SAMPLERS
from mienframe.operators.scoring import backbone_features
from mienframe.operators.sizing import cached, task_count
from mienframe.plans.prepare import read_usable
from mienframe.plans.runs import Run, Settings
from mienframe.sources.checkpoints import load_backbone

# Four large batches per epoch need a higher learning rate for a new head than small batches do.
IMAGE_SETTINGS = Settings(sampler="balanced", steps_per_epoch=4, rate=0.01)


def train_on_images(
    train: DataFrame,
    val: DataFrame,
    backbone: Network,
    output: str,
    settings: Settings = IMAGE_SETTINGS,
    *,
    finetune: bool = False,
    resumable: bool = False,
    n_classes: int = N_CLASSES,
    id_column: str = "row_id",
) -> Run:
    """Train a new head on ``label`` and ``image`` columns; ``finetune`` also trains the backbone.

    The small source images are shuffled and cached, never their tensors. With a frozen backbone,
    features are computed once per epoch and reused across steps. When fine-tuning, each step's
    tasks transform their own samples and backpropagate through the whole network.
    """
    if finetune and not isinstance(backbone, Backbone):
        raise ValueError(
            "Only a backbone given as a table of layers can be fine-tuned."
        )
    if settings.sampler not in SAMPLERS:
        raise ValueError(
            f"Training from images needs a sampler out of {list(SAMPLERS)}."
        )
    size = settings.image_size
    head = Head.zeros(n_classes, count_outputs(backbone, size))
    model = Classifier(backbone, head) if finetune else head
    run = Run(train.sparkSession, output, model, settings, resumable)
    samples = train.select(id_column, "label", "image")
    sampler = SAMPLERS[settings.sampler](samples, id_column, settings.seed)

    augmentation_params = sample_augmentation(
        "image", ["epoch", "draw_id"], settings.seed
    )
    if finetune:
        train_inputs = ["image", augmentation_params.alias("augmentation")]
        val_inputs = ["image"]
    else:
        views = augment_image(
            "image", augmentation_params, size
        ), resize_and_center_crop("image", size)
        train_inputs, val_inputs = (
            [backbone_features(v, backbone).alias("features")] for v in views
        )
    step = run.divide_epoch(sampler.n_rows)
    n_tasks = task_count(train.sparkSession, sampler.n_rows)

    with cached(sampler.pool), cached(val.select("label", *val_inputs)) as val_df:
        while not run.finished:
            epoch_samples = (
                sampler.draw(run.epoch).withColumn("step", step).coalesce(n_tasks)
            )
            # Sort by step so that cache scans can skip blocks belonging to other steps.
            batches = epoch_samples.sortWithinPartitions("step").select(
                "step", "label", *train_inputs
            )
            with cached(batches):
                while not run.awaits_validation:
                    probe = Probe(run.model, col("step") == run.step, gradient=True)
                    run.learn(*measure(batches, [probe], size))
            run.end_epoch(*measure(val_df, [Probe(run.model)], size))
    return run


def train_classifier(
    spark: SparkSession,
    train_csv: str,
    val_csv: str,
    backbone: str,
    output: str,
    settings: Settings = IMAGE_SETTINGS,
    *,
    finetune: bool = False,
    resumable: bool = False,
    strict: bool = False,
    n_classes: int | None = N_CLASSES,
    id_column: str | None = None,
) -> Run:
    """Train on split CSV files, saving the best checkpoint and training history to ``output``.

    Records with an unknown class or invalid image are skipped, or raise an error with ``strict``.
    Sampling is keyed on record position; pass a unique ``id_column`` to make it order-independent.
    With ``n_classes=None``, the number of classes is inferred from the training file.
    """
    storage.require_path(spark, train_csv, "Training CSV")
    storage.require_path(spark, val_csv, "Validation CSV")
    network = load_backbone(spark, backbone)
    extra_columns = [id_column] if id_column else []
    (train, val), n_classes = read_usable(
        spark, [train_csv, val_csv], n_classes, strict, extra_columns
    )
    return train_on_images(
        train,
        val,
        network,
        output,
        settings,
        finetune=finetune,
        resumable=resumable,
        n_classes=n_classes,
        id_column=id_column or "pos",
    )
