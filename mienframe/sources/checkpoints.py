"""Save and load models as Parquet.

A checkpoint is one row with ``checkpoint_name``, ``weights`` (one list per class) and ``bias``.
A full-network checkpoint also includes the backbone's ``layers``. The loaders accept a single
file, a table of checkpoints, or a checkpoint store.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    flatten,
    forall,
    format_string,
    get,
    lit,
    size,
    url_encode,
    when,
)

from mienframe import storage
from mienframe.defaults import CLASS_NAMES, IMAGE_SIZE, N_CLASSES
from mienframe.functions.scores import all_finite
from mienframe.models.backbone import Backbone, ConvLayer
from mienframe.models.classifier import Classifier, Network, count_outputs
from mienframe.models.exported import OnnxNetwork
from mienframe.models.head import Head
from mienframe.operators.sizing import collect_small
from mienframe.sources.tables import SCHEMAS

MAX_LAYERS = 1000

_HEAD_SCHEMA = SCHEMAS["head_checkpoints"]
_LAYER_SCHEMA = SCHEMAS["backbone_layers"]
_CHECKPOINT_SCHEMA = f"{_HEAD_SCHEMA}, layers array<struct<{_LAYER_SCHEMA}>>"


def checkpoint_validation_error(n_classes: int, n_features: int | Column) -> Column:
    """Return a checkpoint row's validation error for the given model shape, or null if valid."""
    has_expected_classes = (size("weights") == n_classes) & (size("bias") == n_classes)
    has_expected_features = forall(
        "weights", lambda row: size(row).eqNullSafe(n_features)
    )
    is_finite = all_finite(concat(flatten("weights"), "bias"))
    return (
        when(~has_expected_classes, f"expected {n_classes} classes")
        .when(
            ~has_expected_features,
            format_string("expected %s weights per class", lit(n_features)),
        )
        .when(~is_finite, "a value is not finite")
    )


def save_checkpoints(checkpoints_df: DataFrame, store_path: str) -> None:
    """Upsert head checkpoints into a store by name, using dynamic partition overwrite."""
    keyed_df = checkpoints_df.withColumn("name", url_encode("checkpoint_name"))
    writer = keyed_df.write.partitionBy("name").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(store_path, mode="overwrite")


def read_checkpoints(spark: SparkSession, path: str) -> DataFrame:
    """Read all checkpoint rows under ``path``."""
    storage.require_path(spark, path, "Checkpoint")
    return spark.read.schema(_CHECKPOINT_SCHEMA).parquet(
        storage.escape_glob(path), recursiveFileLookup=True
    )


def save_model(
    spark: SparkSession, model: Head | Classifier, path: str, name: str
) -> None:
    """Write one checkpoint as a single file, atomically replacing any existing file."""
    head = model.head if isinstance(model, Classifier) else model
    record = {
        "checkpoint_name": name,
        "weights": list(head.weights),
        "bias": head.bias.tolist(),
    }
    if isinstance(model, Classifier):
        record["layers"] = [_serialize_layer(layer) for layer in model.backbone.layers]
    storage.write_records(spark, path, [record], _CHECKPOINT_SCHEMA)


def _serialize_layer(layer: ConvLayer) -> dict:
    return vars(layer) | {
        "shape": layer.weights.shape,
        "weights": layer.weights.ravel(),
    }


def _build_backbone(layer_rows: list[Row]) -> Backbone:
    def deserialize_layer(row: Row) -> ConvLayer:
        weights = np.array(row.weights, np.float32).reshape(row.shape)
        bias = np.array(row.bias, np.float32)
        return ConvLayer(row.layer_no, weights, bias, row.stride, row.padding)

    return Backbone(
        tuple(map(deserialize_layer, sorted(layer_rows, key=lambda row: row.layer_no)))
    )


def _is_onnx_path(path: str) -> bool:
    return path.lower().endswith(".onnx")


def load_backbone(spark: SparkSession, path: str) -> Network:
    """Load a backbone from a table of convolution layers or an ``.onnx`` file."""
    if _is_onnx_path(path):
        return OnnxNetwork.load(spark, path)
    storage.require_path(spark, path, "Backbone")
    layers_df = spark.read.schema(_LAYER_SCHEMA).parquet(storage.escape_glob(path))
    return _build_backbone(collect_small(layers_df, "layers", MAX_LAYERS))


def _load_checkpoint_row(
    spark: SparkSession, path: str, name: str | None, n_classes: int
) -> Row:
    """Load and validate a single checkpoint row.

    It must have ``n_classes`` classes, equal-length weight vectors and only finite values.
    """
    checkpoints_df = read_checkpoints(spark, path)
    matching_df = (
        checkpoints_df
        if name is None
        else checkpoints_df.filter(col("checkpoint_name") == name)
    )
    validation_error = checkpoint_validation_error(n_classes, size(get("weights", 0)))
    matches = matching_df.withColumn("fault", validation_error).take(2)
    if not matches:
        raise FileNotFoundError(f"Checkpoint {name!r} not found in {path}")
    if len(matches) > 1:
        raise ValueError(f"{path} holds several checkpoints; name the one to load.")
    if matches[0].fault:
        raise _incompatible_checkpoint_error(matches[0], matches[0].fault)
    return matches[0]


def _build_head(checkpoint: Row, n_features: int) -> Head:
    head = Head.of(checkpoint.weights, checkpoint.bias)
    if head.n_features != n_features:
        raise _incompatible_checkpoint_error(
            checkpoint, f"{head.n_features} weights per class, not {n_features}"
        )
    return head


def _incompatible_checkpoint_error(checkpoint: Row, reason: str) -> ValueError:
    return ValueError(
        f"Checkpoint {checkpoint.checkpoint_name!r} does not fit: {reason}."
    )


def load_head(
    spark: SparkSession,
    path: str,
    n_features: int,
    name: str | None = None,
    n_classes: int = N_CLASSES,
) -> Head:
    """Load a head, raising if it is missing, has the wrong shape or has non-finite values."""
    return _build_head(_load_checkpoint_row(spark, path, name, n_classes), n_features)


@dataclass(frozen=True)
class SavedModel:
    """Storage location and class names of a model that maps images to logits.

    ``checkpoint`` is the path to either a full network (Parquet or ONNX) or a head to combine with
    the network at ``backbone``. ``name`` selects a checkpoint when the path contains several.
    ``image_size`` is the side length of the square images the model was trained on.
    """

    checkpoint: str
    backbone: str | None = None
    name: str | None = None
    class_names: Mapping[int, str] = field(default_factory=CLASS_NAMES.copy)
    n_classes: int = N_CLASSES
    image_size: int = IMAGE_SIZE

    def load(self, spark: SparkSession) -> Network:
        """Load the model, raising if any component is missing or incompatible."""
        if _is_onnx_path(self.checkpoint):
            network = OnnxNetwork.load(spark, self.checkpoint)
            if count_outputs(network, self.image_size) != self.n_classes:
                raise ValueError(
                    f"{self.checkpoint} does not have {self.n_classes} classes."
                )
            return network
        checkpoint = _load_checkpoint_row(
            spark, self.checkpoint, self.name, self.n_classes
        )
        if checkpoint.layers:
            backbone = _build_backbone(checkpoint.layers)
        elif self.backbone:
            backbone = load_backbone(spark, self.backbone)
        else:
            raise ValueError(
                f"{self.checkpoint} is only a head; give the backbone under it."
            )
        return Classifier(
            backbone, _build_head(checkpoint, count_outputs(backbone, self.image_size))
        )
