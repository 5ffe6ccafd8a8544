"""Tests for per-dataset head training and the batch size, image size and class count options."""

import json
import math
from dataclasses import replace

import numpy as np
import pytest

from mienframe.functions.pixels import decode_pixels
from mienframe.plans.evaluate import evaluate_model
from mienframe.plans.predict import predict_rows
from mienframe.plans.prepare import count_classes
from mienframe.plans.train import IMAGE_SETTINGS, train_classifier
from mienframe.sources.checkpoints import SavedModel, load_head
from mienframe.sources.tables import SCHEMAS
from mienframe.storage import write_records


def test_jobs_support_custom_class_count_batch_size_and_image_size(
    spark, tmp_path, folder
):
    csv_path = str(tmp_path / "data.csv")
    backbone_path = str(tmp_path / "layers.parquet")
    lines = [f"{n % 7},{n % 7 * 40}" for n in range(70)]
    (tmp_path / "data.csv").write_text("\n".join(["label,pixels", *lines]))
    layer = {
        "layer_no": 0,
        "shape": [1, 3, 4, 4],
        "stride": 4,
        "padding": 0,
        "bias": [3.0],
    }
    write_records(
        spark,
        backbone_path,
        [layer | {"weights": [0.02] * 48}],
        SCHEMAS["backbone_layers"],
    )
    settings = replace(IMAGE_SETTINGS, epochs=1, batch_size=32, image_size=8)
    run = train_classifier(
        spark, csv_path, csv_path, backbone_path, folder, settings, n_classes=None
    )
    assert run.head.matrix.shape == (7, 4 + 1)
    assert [step.n_rows for step in run.progress] == [32, 32, 6]

    model = SavedModel(run.path("last"), backbone_path, n_classes=7, image_size=8)
    metrics = evaluate_model(spark, csv_path, model, folder).metrics.first()
    assert (metrics.n_rows, metrics.loss) == (
        70,
        pytest.approx(run.history[0].val_loss),
    )
    assert predict_rows(spark, [6], csv_path, model).first().status == "ok"


@pytest.mark.parametrize("labels", [[0, 2], [1, 2], [-1, 1], []])
def test_count_classes_requires_contiguous_zero_based_labels(spark, labels):
    with pytest.raises(ValueError, match="Cannot infer"):
        count_classes(spark.createDataFrame(zip(labels), "label int"))
