"""Generate a small synthetic test project with many deliberately invalid rows."""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from mienframe.sources.tables import SCHEMAS, table_path
from tests.support.pictures import make_png

LABEL_TEXTS = [
    *(None, "", "NA", "n/a", "None", " NA", "na", "happy", "٣", "-", " "),
    *("3.0", "2.9", "-0.5", " 03", "+4", "4.", "class_2", "class-2", "-1", "6", "1e3"),
    *("2147483647", "2147483648", "9" * 30, "0" * 30 + "1"),
    *(
        '"3", sure',
        "#1",
        "2\n",
        "1\r\nand more",
        "0\r",
        "back\\slash 2\\",
        "émotion\t4 ",
    ),
]
PIXEL_TEXTS = [
    *(None, "", " ", "\t\n", "NA", "null", "7", "1 2 3", "1,2,3,4", "1 2 3 4 5"),
    *(
        "0 64 128 255",
        "\t0  64\n128\r\n255 ",
        "1\x0b2\x0c3 4",
        "007 0255 " + "0" * 30 + "9 00",
    ),
    *(
        "0 64 128 256",
        "0 -1 2 3",
        "1.0 2 3 4",
        "+1 2 3 4",
        "1 2 3 " + "9" * 30,
        "1 2 3 ٤",
    ),
    *("1 2 3 4 5 6 7 8 9", " ".join(["255"] * 16), " ".join(["0"] * 25)),
]
LOGITS = [
    *(None, [], [nan, 1, 2], [1, inf], [-inf, 0], [1, None, 2], [5]),
    *(
        [1, 3, 3],
        [0] * 8,
        [0] * 16,
        [0.0, -0.0],
        [-0.0, 0.0],
        [1000, 0, -1000],
        [3e38, -3e38, 0],
    ),
    *([0, 0, 0, 0, 0, 9, 1], [-2000, -2001, -1999, -2000, -3000]),
]
SERIES = [
    *(None, [], [None], [0, 0, 0], [-5, -1], [0, 40, 40, 55, 50, 70], [70, 85, 99, 85]),
    *([nan, 10, inf, None, 20, -inf], [84.999, nan, 70], [99], [50, 99, 99]),
]


def _make_timestamp(minutes):
    return datetime(2026, 3, 1, 22, tzinfo=UTC) + timedelta(minutes=minutes)


def _make_pixels(rng, side):
    return " ".join(str(rng.randrange(256)) for _ in range(side * side))


def _make_face_rows(rng):
    def random_tag():
        return rng.choice(["train"] * 4 + ["val", "test"] * 2 + [None, "Train", "all"])

    rows = [
        ('mixed, "ü".csv', text, _make_pixels(rng, 3), random_tag())
        for text in LABEL_TEXTS
    ]
    rows += [
        (f"one {n}.csv", text, "1 2 3 4", "val") for n, text in enumerate(LABEL_TEXTS)
    ]
    rows += [
        (f"px{n % 9}.csv", str(n % 5), text, random_tag())
        for n, text in enumerate(PIXEL_TEXTS)
    ]
    rows += [(" test.csv", "1", text, "test") for text in PIXEL_TEXTS]
    rows += [
        ("big.csv", str(n % 3), _make_pixels(rng, 2 + n % 7), random_tag())
        for n in range(70)
    ]
    rows += [("big.csv", "4", _make_pixels(rng, 300), "test")]
    ids = [
        -(2**63),
        -5,
        2**53 + 1,
        2**63 - 2,
        2**63 - 1,
        *range(0, 3 * len(rows) - 15, 3),
    ]
    rng.shuffle(ids)
    return [
        (row_id, *row, _make_timestamp(17 * n))
        for n, (row_id, row) in enumerate(zip(ids, rows))
    ]


def _make_csv_files():
    def make_csv_rows(labels):
        return "".join(f"{label},1 2 3 4\n" for label in labels).encode()

    contents = [
        *(
            None,
            b"",
            b"\n\r\n",
            b"\xef\xbb\xbf",
            b"emotion,pixels",
            b"mood,image\n1,1\n",
            b" \n1",
        ),
        b'\xef\xbb\xbf\r\n\nLabel;"Pixel-Values"\r\n\r\n1;"1 2\r\n3 4"\r\n2;5 6 7 8;extra\r\n3',
        b'note|pixels|target\n"say ""hi""|"|9|0\n5" disk|8|class-1\n"a"b""|7|2\n"open|6|3\n,1|4\n',
        b'emotion,pixels\n1,"1 2 3 4',
        b"emotion\tpixels\t\n\t\t\n1\t1\t\xff\xfe\na\rb\t2\n",
        b"a;b,c\n1;2,3\n",
        b'"emo\ntion",pixels,label\n1,2,3\n',
        b"class, EMOTION ,emotion,pixel,,pixels\n1,2,3,4,x,1 2 3 4\n1,2,3,4,x,1 2 3\n",
        b"id,emotion_id,pixel values\n1,2,3\n",
        b"s,x\n1,2\n",
        b"emotion,pixels\n1,1 2 3\n1,1 2 3 4\n",
        b"emotion,pixels\n1,1 2 3 256\n2,NA\n3,5\n4,007 1 2 3\n",
        b"emotion,pixels\n" + make_csv_rows([1, "NA", 2]),
        b"emotion,pixels\n" + make_csv_rows([1, "happy"]),
        b"emotion,pixels\n" + make_csv_rows([1, 2**31]),
        b"emotion,pixels\n" + make_csv_rows([0] * 20 + [1]),
        b"emotion,pixels\n" + make_csv_rows([0] * 30 + [1] * 3),
        b"emotion,pixels\n" + make_csv_rows([0] * 4),
        b"emotion,pixels\n" + make_csv_rows(["-1", "2.9", "10"] * 9),
        b'emotion,pixels,"a,b",split\n'
        + make_csv_rows(["-1", "class_2"] * 10)
        + b'2,4,"x\n""y",old',
    ]
    return [
        (3 * n, f"in/{n % 20}.csv", content, _make_timestamp(n))
        for n, content in enumerate(contents)
    ]


def _make_image_files(rng, sample_rows):
    def make_noise(*shape):
        return np.random.default_rng(rng.randrange(2**32)).integers(0, 256, shape)

    contents = (row["content"] or b"" for row in sample_rows)
    jpeg = max((c for c in contents if c[:2] + c[-2:] == b"\xff\xd8\xff\xd9"), key=len)
    png = make_png(make_noise(30, 31, 3))
    gif = b"GIF89a\1\0\1\0\x80\0\0\0\0\0\xff\xff\xff,\0\0\0\0\1\0\1\0\0\2\2D\1\0;"
    files = [
        *(
            None,
            b"",
            b"<html></html>",
            gif,
            png[:-12],
            png[:200],
            jpeg[:-2],
            jpeg[:-40],
        ),
        *(
            png,
            png,
            jpeg,
            png[:50] + bytes(100) + png[150:],
            make_png([[[10, 20, 30]]]),
        ),
        *(
            make_png(make_noise(9, 5)),
            make_png(make_noise(7, 7, 2)),
            make_png(make_noise(6, 20, 4)),
        ),
        *(
            make_png(make_noise(8, 8) % 4, make_noise(4, 3)),
            make_png(make_noise(1, 12, 3)),
        ),
        *(
            make_png(make_noise(256, 257, 3)),
            make_png(make_noise(259, 256)),
            make_png(make_noise(300, 410, 3)),
        ),
    ]
    paths = [f"up/pic {n % 8}.{'JPG' if n % 2 else 'png'}" for n in range(len(files))]
    return [
        (n - 3, paths[n], file, _make_timestamp(n * 5 % 3))
        for n, file in enumerate(files)
    ]


def _make_face_features(rng):
    def make_vector(label):
        return [rng.random() + (j % 5 == label) / 3 for j in range(64)]

    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        [nan] * 64,
        [inf] + [0] * 63,
        [None] + [0] * 63,
    ]
    rows = [
        (tag, 1, features)
        for features in invalid_vectors
        for tag in ("train", "val", "test")
    ]
    rows += [("train", label, make_vector(0)) for label in (None, -1, 5)]
    rows += [("train", label, make_vector(label)) for label in (0, 0, 0, 2, 2, 3)]
    rows += [
        (tag, n % 5, make_vector(n % 5))
        for n in range(11)
        for tag in ("val", "test", None)
    ]
    return [(1000 - 7 * n, *row) for n, row in enumerate(rows)]


def _make_sample_scores(rng):
    labels = [None, -1, 0, 1, 2, 5, 2**31 - 1]
    rows = [(1, label, logits) for logits in LOGITS for label in labels]
    rows += [(2, 0, [nan] * 5)] * 3 + [(3, 1, [2, 1, 0, 0, 0])] * 8 + [(4, 0, [1, 0])]
    rows += [(99, n % 5, [rng.gauss(0, 2) for _ in range(5)]) for n in range(300)]
    scores = [
        (run_id, 2 * n, *rest, _make_timestamp(n))
        for n, (run_id, *rest) in enumerate(rows)
    ]
    return scores + scores[::3]


def _make_batch_logs(rng):
    def make_log(run_id, epoch, phase, index):
        batch_size = rng.choice([32, 32, 7])
        loss = rng.choice([None, nan, inf] + [rng.random()] * 20)
        n_correct = rng.choice(
            [None, batch_size] + [rng.randint(batch_size // 2, batch_size)] * 10
        )
        return (
            run_id,
            epoch,
            phase,
            index,
            batch_size,
            loss,
            n_correct,
            _make_timestamp(rng.randrange(9000)),
        )

    logs = [
        make_log(1, e, "train", n)
        for e in (1, 2)
        for n in range(160)
        if (e, n) != (2, 50)
    ]
    logs += [
        make_log(run_id, e, "val", n)
        for run_id in (1, 2)
        for e in range(1, 9)
        for n in range(2)
    ]
    logs += [make_log(3, 1, "train", n * 70_001 // 25 * 25) for n in range(30)]
    logs += [
        (4, 1, "val", 0, 5, nan, 1, _make_timestamp(0)),
        (5, 2, "val", 0, 5, 1.0, 0, _make_timestamp(0)),
    ]
    logs += [
        (6, epoch, "val", 0, 20 * epoch, 1.0, 17 * epoch, _make_timestamp(0))
        for epoch in (3, 2)
    ]
    return logs + logs[::4]


def _make_run_histories(rng):
    def random_metrics():
        return [rng.choice(SERIES) for _ in range(3)]

    output_dirs = ["outputs", "Outputs", "outputs/", "", "a b/ü"]
    runs = [
        (n, output_dirs[n % 5], _make_timestamp(n % 3), *random_metrics(), accuracies)
        for n, accuracies in enumerate(SERIES * 2)
    ]
    return [*runs, (50, "a b/ü", _make_timestamp(9), None, [], None, None)]


def _make_row_requests():
    indexes = [None, 2**63 - 1, -(2**63), *range(-70, 70), *[3] * 40]
    requests = [(n, index, _make_timestamp(n)) for n, index in enumerate(indexes)]
    return requests + requests[::5]


def _make_head_checkpoints(sample_rows):
    deployed = next(row for row in sample_rows if row["checkpoint_name"] == "deployed")
    weights = deployed["weights"]
    bias = deployed["bias"]
    return [
        *(
            (name, weights, bias)
            for name in ("deployed", "Zed", "a/b=c %41 ü", "007", "")
        ),
        ("zeros", [[0.0] * 64] * 5, [0.0] * 5),
        ("no classes", [], []),
        ("null class", [*weights[:4], None], bias),
        ("null weight", [*weights[:4], [None] * 64], bias),
        ("ragged", [*weights[:4], [0.0] * 65], bias),
        ("short bias", weights, bias[:4]),
        ("infinite bias", weights, [inf] * 5),
    ]


def write_table(output_dir, name, rows, reference_project):
    """Write tuples as a project table, using that table's schema from ``reference_project``."""
    schema = pq.read_schema(table_path(reference_project, name))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, table_path(output_dir, name))


def write_edge_case_project(output_dir, sample_project):
    """Write all tables, reusing the networks, deployed head and a JPEG from ``sample_project``."""
    rng = random.Random(7)
    sample = {
        name: pq.read_table(table_path(sample_project, name)).to_pylist()
        for name in SCHEMAS
    }
    tables = {
        "face_rows": _make_face_rows(rng),
        "csv_files": _make_csv_files(),
        "image_files": _make_image_files(rng, sample["image_files"]),
        "face_features": _make_face_features(rng),
        "sample_scores": _make_sample_scores(rng),
        "batch_logs": _make_batch_logs(rng),
        "run_histories": _make_run_histories(rng),
        "row_requests": _make_row_requests(),
        "class_names": [(0, "anger"), (1, "dégoût"), (2, "sad"), (4, "surprise")],
        "backbone_layers": [tuple(row.values()) for row in sample["backbone_layers"]],
        "head_checkpoints": _make_head_checkpoints(sample["head_checkpoints"]),
        "exported_networks": [
            tuple(row.values()) for row in sample["exported_networks"]
        ],
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rng.sample(rows, len(rows)), sample_project)
    return str(output_dir)
