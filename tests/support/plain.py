"""Single-machine reference implementations using exact or double-precision arithmetic."""

import colorsys
import math
import re
from collections import Counter
from fractions import Fraction
from functools import cache
from types import SimpleNamespace

import numpy as np

from tests.support.compare import table_rows
from tests.support.pictures import decode_image

NULL_VALUES = {None, "", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"}
MEANS = np.array([0.485, 0.456, 0.406])
STDS = np.array([0.229, 0.224, 0.225])


def label_of(text, pattern="-?[0-9]+"):
    match = re.search(pattern, text or "")
    return int(match[0]) if match and -(2**31) <= int(match[0]) < 2**31 else None


def coerce_labels(texts):
    all_numeric = all(
        re.fullmatch(r"\s*[+-]?\d+(\.\d+)?\s*", text, re.ASCII) for text in texts
    )
    return [
        label_of(text) if all_numeric else label_of(text, "[0-9]+") for text in texts
    ]


def tokenize(text):
    return re.findall(r"\S+", text or "", re.ASCII)


def image_of(text):
    tokens = tokenize(text)
    side = math.isqrt(len(tokens))
    digits = "".join(tokens)
    if side**2 != len(tokens) or not (digits.isascii() and digits.isdigit()):
        return None
    pixels = list(map(int, tokens))
    return np.reshape(pixels, (side, side, 1)) if max(pixels) <= 255 else None


@cache
def faces(project):
    """Return face rows keyed by ascending ID, with ``label``, ``image`` and ``usable`` added."""
    rows = {}
    for row in sorted(table_rows(project, "face_rows"), key=lambda row: row["row_id"]):
        label = label_of(row["emotion"])
        image = image_of(row["pixels"])
        usable = label in range(5) and image is not None
        rows[row["row_id"]] = SimpleNamespace(
            **row, label=label, image=image, usable=usable
        )
    return rows


def load_face_images(project, tag=None):
    rows = faces(project).values()
    return {
        r.row_id: r.image
        for r in rows
        if r.image is not None and tag in (None, r.usage_tag)
    }


def load_face_labels(project, tag=None):
    rows = faces(project).values()
    return {
        r.row_id: r.label
        for r in rows
        if r.label is not None and tag in (None, r.usage_tag)
    }


@cache
def uploads(project):
    """Return the format and decoded image of each readable upload, keyed by image ID."""
    files = {
        r["image_id"]: decode_image(r["content"])
        for r in table_rows(project, "image_files")
    }
    return {
        image_id: file for image_id, file in files.items() if file[0] != "unreadable"
    }


def get_class_name(project, label):
    names = {
        row["label"]: row["class_name"] for row in table_rows(project, "class_names")
    }
    return names.get(label, str(label))


def _allocate_proportionally(sizes, n_samples):
    exact = {
        label: Fraction(n * n_samples, sum(sizes.values()))
        for label, n in sizes.items()
    }
    floors = {label: math.floor(value) for label, value in exact.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (floors[label] - exact[label], label)
    )
    rounded_up = by_remainder[: n_samples - sum(floors.values())]
    return {label: floors[label] + (label in rounded_up) for label in sizes}


def quotas(labels):
    """Return stratified row counts per (split, label). ``labels`` may map labels to class sizes."""
    sizes = Counter(labels)
    n_holdout = math.ceil(sizes.total() * (1.0 - 0.7))
    train = _allocate_proportionally(sizes, sizes.total() - n_holdout)
    val = _allocate_proportionally(
        {label: n - train[label] for label, n in sizes.items()}, n_holdout // 2
    )
    test = {label: n - train[label] - val[label] for label, n in sizes.items()}
    splits = {"train": train, "val": val, "test": test}
    return +Counter(
        {(name, label): splits[name][label] for name in splits for label in sizes}
    )


@cache
def _axis_weights(n, m, cubic):
    distance = np.abs((2 * np.arange(n) + 1) * m - (2 * np.arange(m)[:, None] + 1) * n)
    if not cubic:
        return np.maximum(0, 2.0 * max(n, m) - distance)
    x = distance / (2 * max(n, m))
    outer_weights = np.where(x < 2, -0.5 * x**3 + 2.5 * x**2 - 4 * x + 2, 0)
    return np.where(x < 1, 1.5 * x**3 - 2.5 * x**2 + 1, outer_weights)


def resize(picture, height, width, cubic=False):
    for size in (width, height):
        weights = _axis_weights(picture.shape[1], size, cubic)
        weighted_sums = np.tensordot(weights, picture, (1, 1))
        picture = np.floor(
            weighted_sums / weights.sum(axis=1)[:, None, None] + 0.5
        ).clip(0, 255)
    return picture


def resize_shorter_side(picture, size=256):
    height, width = picture.shape[:2]
    shorter_side = min(height, width)
    return resize(picture, size * height // shorter_side, size * width // shorter_side)


def centre_crop(picture, size=224):
    top, left = (round((length - size) / 2) for length in picture.shape[:2])
    return top, left, picture[top : top + size, left : left + size]


def resized_crop(picture, row):
    crop = resize_shorter_side(picture)[row.box_top :, row.box_left :][
        : row.box_height, : row.box_width
    ]
    assert crop.shape[:2] == (row.box_height, row.box_width)
    return resize(crop, 224, 224)


def _rotate_hue(picture, hue_shift):
    colours, inverse_indexes = np.unique(
        picture.reshape(-1, 3), axis=0, return_inverse=True
    )
    hsv = (colorsys.rgb_to_hsv(*colour) for colour in colours.tolist())
    shifted = np.array(
        [colorsys.hsv_to_rgb((h + hue_shift) % 1, s, v) for h, s, v in hsv]
    )
    return shifted[inverse_indexes].reshape(picture.shape)


def jitter(picture, order, brightness, contrast, saturation=1.0, hue=0.0):
    picture = np.broadcast_to(picture, (*picture.shape[:2], 3))
    for step in order:
        grey = picture @ np.array([[0.299], [0.587], [0.114]])
        if step != "h":
            blends = {
                "b": (brightness, 0),
                "c": (contrast, grey.mean()),
                "s": (saturation, grey),
            }
            factor, base = blends[step]
            picture = factor * picture + (1 - factor) * base
        elif hue:
            picture = _rotate_hue(picture, hue)
        picture = np.floor(picture + 0.5).clip(0, 255)
    return picture


def normalize(picture):
    return ((picture / 255 - MEANS) / STDS).transpose(2, 0, 1)


def to_eval_tensor(picture):
    return normalize(centre_crop(resize_shorter_side(picture))[2])


@cache
def layers(project):
    rows = sorted(
        table_rows(project, "backbone_layers"), key=lambda row: row["layer_no"]
    )
    return [row | {"weights": np.reshape(row["weights"], row["shape"])} for row in rows]


def features(tensor, network):
    for layer in network:
        weights, stride, padding = (
            layer["weights"],
            layer["stride"],
            (layer["padding"],) * 2,
        )
        padded = np.pad(tensor, [(0, 0), padding, padding])
        height, width = (np.subtract(padded.shape[1:], weights.shape[2:])) // stride + 1
        conv_output = sum(
            np.tensordot(
                weights[..., i, j],
                padded[:, i::stride, j::stride][:, :height, :width],
                1,
            )
            for i, j in np.ndindex(weights.shape[2:])
        )
        tensor = np.maximum(0, conv_output + np.reshape(layer["bias"], (-1, 1, 1)))
    return tensor.ravel()


@cache
def face_features(project):
    images = load_face_images(project).items()
    return {
        row_id: features(to_eval_tensor(image), layers(project))
        for row_id, image in images
    }


@cache
def deployed(project):
    heads = {
        row["checkpoint_name"]: row for row in table_rows(project, "head_checkpoints")
    }
    return np.column_stack([heads["deployed"]["weights"], heads["deployed"]["bias"]])


def predict_probabilities(head, vectors):
    exp_logits = np.exp(vectors @ head[:, :-1].T + head[:, -1])
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def predict_face_probabilities(project, row_id):
    return predict_probabilities(deployed(project), face_features(project)[row_id])


def predict_image_probabilities(project, picture):
    return predict_probabilities(
        deployed(project), features(to_eval_tensor(picture), layers(project))
    )


def measure(head, vectors, labels):
    """Return the mean cross-entropy loss, accuracy in percent and mean gradient."""
    if len(labels) == 0:
        return 0.0, 0.0, np.zeros_like(head)
    probs = predict_probabilities(head, np.array(vectors))
    loss = -np.log(probs[range(len(labels)), labels]).mean()
    inputs = np.column_stack([vectors, np.ones(len(labels))])
    gradient = (probs - np.eye(len(head))[labels]).T @ inputs / len(labels)
    return (
        float(loss),
        100 * int((probs.argmax(axis=1) == labels).sum()) / len(labels),
        gradient,
    )


def evaluate_by_group(project, key_fn):
    """Return the sample count, correct count, accuracy and mean loss per group of usable faces."""
    groups = {}
    for face in faces(project).values():
        if face.usable:
            groups.setdefault(key_fn(face), []).append(face)
    rows = []
    for key, members in groups.items():
        vectors = [face_features(project)[face.row_id] for face in members]
        loss, accuracy, _ = measure(
            deployed(project), vectors, [face.label for face in members]
        )
        rows.append(
            (*key, len(members), round(accuracy * len(members) / 100), accuracy, loss)
        )
    return rows


def load_split_features(project, tag):
    """Return a split's valid feature vectors and labels, sorted by sample ID."""
    rows = [
        row
        for row in sorted(
            table_rows(project, "face_features"), key=lambda row: row["sample_id"]
        )
        if row["usage_tag"] == tag
        and row["label"] in range(5)
        and len(row["features"] or []) == 64
        and np.isfinite(np.array(row["features"], float)).all()
    ]
    return np.array([row["features"] for row in rows]), np.array(
        [row["label"] for row in rows]
    )


def make_adamw_step(lr, weight_decay=0.0001):
    """Return a stateful function that applies one AdamW update per call."""
    gradients = []

    def update(weights, gradient):
        gradients.insert(0, gradient)
        lags = np.arange(len(gradients))
        first_moment = np.average(gradients, axis=0, weights=0.9**lags)
        second_moment = np.average(np.square(gradients), axis=0, weights=0.999**lags)
        return weights * (1 - lr * weight_decay) - lr * first_moment / (
            np.sqrt(second_moment) + 1e-8
        )

    return update


def fit(project, lr=0.0003, target_acc=math.inf):
    """Run full-batch training and return the history and the initial and per-epoch heads."""
    train = load_split_features(project, "train")
    val = load_split_features(project, "val")
    history = []
    heads = [np.zeros((5, 65))]
    update = make_adamw_step(lr)
    best_acc = 0
    while len(history) < 30 and best_acc < target_acc:
        train_loss, train_acc, gradient = measure(heads[-1], *train)
        heads.append(update(heads[-1], gradient))
        val_loss, val_acc, _ = measure(heads[-1], *val)
        history.append(
            (
                len(history) + 1,
                train_loss,
                train_acc,
                val_loss,
                val_acc,
                val_acc > best_acc,
            )
        )
        best_acc = max(best_acc, val_acc)
    return history, heads
