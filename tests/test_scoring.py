"""Tests for feature extraction, predictions, evaluation metrics and learning curve charts."""

import math
from collections import defaultdict
from dataclasses import replace
from pathlib import Path
from xml.etree import ElementTree

import numpy as np
import onnxruntime
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import array, lit, posexplode

from mienframe.functions.images import to_rgb
from mienframe.models.backbone import Backbone
from mienframe.operators import metrics
from mienframe.operators.scoring import extract_features
from mienframe.plans.predict import predict_rows
from mienframe.queries import runs, scores
from mienframe.queries.project import (
    deployed_model,
    load_deployed_network,
    read_face_images,
)
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.pictures import decode_image

# An ONNX model with a fixed batch size of 2 that outputs the per-channel means of each image.
CHANNEL_MEANS_ONNX = bytes.fromhex(
    "08083a8b010a240a06696d61676573120776616c75655f302211476c6f62616c41766572616765506f6f6c0a"
    "1b0a0776616c75655f30120776616c75655f312207466c617474656e12076e6574776f726b5a220a06696d61"
    "67657312180a16080112120a0208020a0208030a0308e0010a0308e00162190a0776616c75655f31120e0a0c"
    "080112080a0208020a0208034202100d"
)


@pytest.mark.parametrize("padding", [0, 2])
def test_greyscale_and_rgb_features_match_in_mixed_input(
    spark, awkward_project, padding
):
    first_layer, *other_layers = load_deployed_network(
        spark, awkward_project
    ).backbone.layers
    backbone = Backbone((replace(first_layer, padding=padding), *other_layers))
    pairs_df = read_face_images(spark, awkward_project).withColumn(
        "colour", to_rgb("image")
    )
    mixed_df = pairs_df.select(
        "row_id", posexplode(array("image", "colour", lit(None)))
    )
    rows = (
        extract_features(mixed_df, backbone, "col")
        .drop("col")
        .orderBy("row_id", "pos")
        .collect()
    )
    assert [row.pos for row in rows] == [0, 1] * len(
        plain.load_face_images(awkward_project)
    )
    features = np.array([row.features for row in rows])
    assert_allclose(features[::2], features[1::2], atol=2e-5)


def test_every_preview_has_the_same_size(spark, awkward_project, tmp_path, folder):
    (tmp_path / "test.csv").write_text("label,pixels\n2,1 2 3 4\n3,9\n")
    model = deployed_model(
        awkward_project, class_names={2: "a", 3: "a very long name" * 3}
    )
    predictions_df = predict_rows(
        spark, [0, 1], str(tmp_path / "test.csv"), model, previews=folder
    )
    for row in predictions_df.collect():
        _, preview = decode_image(Path(folder, "pictures", row.file_name).read_bytes())
        assert preview.shape[:2] == (224, 224)


def test_confidence_quantiles_are_within_rank_error_bound(spark, project):
    groups = defaultdict(list)
    for row in (
        scores.read_evaluated_scores(spark, project, "correct", "confidence")
        .dropna()
        .collect()
    ):
        groups[row.run_id, row.correct].append(row.confidence)
    rows = scores.approx_confidence_quantiles(spark, project).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(v)) for key, v in groups.items()
    )
    for row in rows:
        for quantile, value in zip((0.1, 0.5, 0.9), row[3:], strict=True):
            ranks = 1 + np.flatnonzero(np.sort(groups[row[:2]]) == value)
            assert np.abs(ranks - quantile * row.n).min() <= 0.002 * row.n + 1


def test_metrics_on_known_values_and_empty_input(spark):
    cases = [([2, 1, 0], 0), ([0, 0, 0], 1), ([1, 3, 3], 2), ([1000, 0, -1000], 1)]
    df = spark.createDataFrame(cases, "logits array<int>, label int")
    evaluated_df = metrics.evaluate_predictions(
        df.withColumn("logits", df.logits.cast("array<double>"))
    )
    assert_same_rows(
        metrics.evaluate(evaluated_df).collect(), [(4, 0, 1, 25.0, 250.566210)], 1e-8
    )
    assert metrics.evaluate(evaluated_df.limit(0)).collect() == [(0, 0, 0, 0.0, 0.0)]
    confusion_df = metrics.confusion_matrix(evaluated_df.limit(0), n_classes=2)
    assert confusion_df.collect() == [(0, [0, 0]), (1, [0, 0])]


def test_charts_plot_every_point_to_scale(spark, project):
    curves = runs.learning_curves(spark, project).toPandas().sort_values("epoch")
    groups = dict(list(curves.groupby(["run_id", "metric"])))
    charts = runs.curve_charts(spark, project).collect()
    assert sorted(row[:3] for row in charts) == sorted(
        (*key, len(v)) for key, v in groups.items()
    )
    for chart in charts:
        points = groups[chart[:2]]
        values = points.metric_value
        points["x"] = 70 + 500 * (points.epoch - 1) / max(points.epoch.max() - 1, 1)
        points["y"] = 40 + 300 * ((values.max() - values) / np.ptp(values)).fillna(0.5)
        for line in ElementTree.fromstring(chart.svg).findall("{*}polyline"):
            actual = np.array(
                line.get("points").replace(",", " ").split(), float
            ).reshape(-1, 2)
            expected = points[points.phase == line.get("id")]
            assert_allclose(actual[1:], expected[["x", "y"]], atol=0.06)
