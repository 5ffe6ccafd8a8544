"""Tests for distributed training, using a local reference implementation and held-out accuracy."""

import json
from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from mienframe.functions.arrow import unpack
from mienframe.models.backbone import Backbone, ConvLayer
from mienframe.models.classifier import Classifier
from mienframe.models.head import Head
from mienframe.operators.validation import filter_usable_rows
from mienframe.plans import fit
from mienframe.plans.prepare import prepare_splits
from mienframe.plans.train import IMAGE_SETTINGS, train_on_images
from mienframe.queries.project import load_deployed_network, read_faces, features
from mienframe.sources.checkpoints import load_head
from tests.support import plain


def load_head_matrix(spark, path):
    return load_head(spark, path, 64).matrix


def build_head_from_cells(cells):
    head = np.full((5, 65), np.nan)
    for cell in cells:
        head[cell.class_id, cell.feature_no] = cell.weight
    return head


def best_epoch(history):
    return max(history, key=lambda epoch: epoch[4])[0]


@pytest.mark.parametrize("present", [[0, 2, 3], [2, 3], [2], []], ids=str)
def test_balanced_head_never_predicts_absent_class(spark, awkward_project, present):
    train_df = features(spark, awkward_project, "train")
    head = fit.fit_balanced_head(train_df.filter(train_df.label.isin(present)), 64)
    vectors, labels = plain.load_split_features(awkward_project, "train")
    assert np.isfinite(head.matrix).all()
    assert set(head(vectors).argmax(axis=1)) == set(present or [0])
    assert all(
        head(vectors).argmax(axis=1)[labels == label][0] == label for label in present
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    layer_specs = [((4, 3, 3, 2), 2, 0), ((5, 4, 3, 3), 2, 1), ((6, 5, 2, 2), 1, 0)]
    layers = [
        ConvLayer(
            n, rng.normal(0, 0.4, shape), rng.normal(0, 0.4, shape[0]), stride, padding
        )
        for n, (shape, stride, padding) in enumerate(layer_specs)
    ]
    tensors = rng.normal(size=(3, 3, 12, 11))
    grad_output = rng.normal(size=(3, 2))
    model = Classifier(Backbone(tuple(layers)), Head(rng.normal(size=(2, 25))))
    model = model.with_parameters(model.parameters)

    def central_difference(delta):
        model_plus, model_minus = (
            model.with_parameters(model.parameters + sign * delta) for sign in (1, -1)
        )
        distance = (model_plus.parameters - model_minus.parameters).sum()
        return (
            (model_plus(tensors) - model_minus(tensors)) * grad_output
        ).sum() / distance

    expected = [
        central_difference(delta) for delta in 1e-6 * np.eye(model.parameters.size)
    ]
    assert_allclose(model.forward(tensors)[1](grad_output), expected, atol=1e-6)


def test_image_training_matches_reference_on_augmented_samples(
    spark, awkward_project, folder
):
    train_df, val_df = (
        filter_usable_rows(read_faces(spark, awkward_project, split))
        for split in ("train", "val")
    )
    backbone = load_deployed_network(spark, awkward_project).backbone
    settings = replace(IMAGE_SETTINGS, epochs=2, steps_per_epoch=2)
    run = train_on_images(train_df, val_df, backbone, folder, settings)

    head = np.zeros((5, 65))
    adamw_step = plain.make_adamw_step(0.01)
    layers = plain.layers(awkward_project)
    for epoch in run.history:
        epoch_table = prepare_splits(
            train_df, val_df, epoch=epoch.epoch, batch_size=1000
        ).train.toArrow()
        (tensors,), (labels,) = (
            unpack(epoch_table["tensors"].combine_chunks()),
            epoch_table["labels"].to_numpy(),
        )
        vectors = np.array([plain.features(tensor, layers) for tensor in tensors])
        step_ids = 2 * np.arange(len(labels)) // len(labels)
        loss_sum = 0
        for batch_mask in (step_ids == 0, step_ids == 1):
            loss, _, gradient = plain.measure(
                head, vectors[batch_mask], labels[batch_mask]
            )
            head = adamw_step(head, gradient)
            loss_sum = loss_sum + loss * batch_mask.sum()
        assert epoch.train_loss == pytest.approx(loss_sum / len(labels), rel=1e-4)
        assert_allclose(epoch.head, head, atol=1e-4)


def test_resumed_finetuning_matches_uninterrupted_run(spark, awkward_project, folder):
    splits = [
        filter_usable_rows(read_faces(spark, awkward_project, split))
        for split in ("train", "val")
    ]
    backbone = load_deployed_network(spark, awkward_project).backbone

    def finetune(run_name, epochs):
        settings = replace(IMAGE_SETTINGS, epochs=epochs, steps_per_epoch=2)
        options = {"finetune": True, "resumable": True}
        return train_on_images(
            *splits, backbone, f"{folder}/{run_name}", settings, **options
        )

    finetune("broken", 1)
    assert_array_equal(
        finetune("broken", 2).model.parameters, finetune("unbroken", 2).model.parameters
    )
