"""Tests for reading, indexing, writing and splitting a CSV dataset."""

import csv as standard_csv
import gzip
import json
import random
from collections import Counter
from pathlib import Path

import pytest

from mienframe import storage
from mienframe.defaults import SPLITS
from mienframe.plans.split import split_dataset
from mienframe.sources import csv, csv_records
from tests.support import plain, plain_csv


@pytest.fixture
def write(tmp_path):
    def write_file(text, name="data.csv"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write_file


def read_part_files(directory):
    """Return the header and all records of a written dataset, using the stdlib CSV reader."""
    parts = []
    for part in sorted(Path(directory).glob("part-*")):
        with part.open(newline="") as csv_file:
            parts.append(list(map(tuple, standard_csv.reader(csv_file))))
    (header,) = {part[0] for part in parts}
    return header, [record for part in parts for record in part[1:]]


@pytest.mark.parametrize("delimiter", ",;\t|")
@pytest.mark.parametrize(
    ("start", "end", "cell"),
    [("", "\n", "1 2"), ("\ufeff", "\r\n", "1\n2"), ("\ufeff\r\n\n", "\r\n", "1 2")],
)
def test_csv_dialects_parse_to_same_rows(spark, write, delimiter, start, end, cell):
    lines = ['"Label", pixels', f'NA,"{cell}"', "", '" say ""3"" ",', "4", "5,6,7"]
    path = write(start + end.join(lines).replace(",", delimiter))
    df = csv.read_csv(spark, path, ordered=True).orderBy("_order").drop("_order")
    assert df.columns == ["Label", " pixels"]
    assert df.collect() == [("NA", cell), (' say "3" ', None), ("4", None), ("5", "6")]
    assert csv.find_column_roles(df) == ("Label", " pixels")


def test_missing_file_header_or_label_column_raises(spark, write, folder):
    with pytest.raises(FileNotFoundError):
        split_dataset(spark, f"{folder}/absent.csv", folder)
    with pytest.raises(ValueError, match="no header"):
        csv.read_csv(spark, write("\n\n"))
    with pytest.raises(ValueError, match="emotion_id"):
        csv.read_labelled_csv(spark, write("emotion_id,pixels\n1,2\n"))


def test_rejects_part_files_with_mismatched_headers(spark, write, tmp_path):
    write("label,pixels\n1,2\n", "parts/a.csv")
    write("pixels,label\n2,1\n", "parts/b.csv")
    with pytest.raises(ValueError, match="different headers"):
        csv.read_csv(spark, str(tmp_path / "parts"))


@pytest.mark.parametrize("block_bytes", [5, 1 << 20])
@pytest.mark.parametrize("last", ["9\t9", '9\t"9\n9"', '9\t"9'])
def test_record_parsing_is_independent_of_other_records(
    spark, write, monkeypatch, block_bytes, last
):
    monkeypatch.setattr(csv_records, "BLOCK_BYTES", block_bytes)
    text = f'label\tpixels\n\t\n1\t7\r8\n2\t"4" 5\n{last}'
    records_df, n_records = csv.open_csv(spark, write(text, "_data[1].csv"))
    last_record = plain_csv.parse(text.encode())[2][-1]
    assert n_records == 4
    assert records_df.orderBy("_order").collect() == [
        (None, None, 0),
        ("1", "7\r8", 1),
        ("2", "4 5", 2),
        (*last_record, 3),
    ]


@pytest.mark.parametrize("block_bytes", [7, 1 << 20])
def test_gzip_and_uncompressed_parts_parse_identically(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(csv_records, "BLOCK_BYTES", block_bytes)
    rows = [(str(n), f'{n}\n\n"é"' if n % 2 else "1 2") for n in range(40)]
    lines = [f'{label};"{cell.replace('"', '""')}"' for label, cell in rows]
    text = "\r\n".join(["\ufefflabel;pixels", *lines]).encode()
    parts = [
        gzip.compress(text),
        gzip.compress(b""),
        gzip.compress(b"label;pixels"),
        text,
    ]
    for part_index, content in enumerate(parts):
        (tmp_path / f"part-{part_index}").write_bytes(content)
    records_df, n_records = csv.open_csv(spark, str(tmp_path))
    assert n_records == 80
    assert records_df.orderBy("_order").collect() == [
        (*row, n) for n, row in enumerate(rows * 2)
    ]


def test_rejects_oversized_record_instead_of_buffering_it(spark, write, monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 100)
    byte_range = {"path": f"file:{write('x')}", "start": 7, "end": 200}
    with pytest.raises(ValueError, match="after byte 7"):
        next(csv_records._read_range_contents(byte_range))


def test_every_record_is_split_or_quarantined(spark, write, folder):
    text = "label\tpixels\n\t\n" + "".join(f"{n % 2}\t{n}\n" for n in range(10))
    summary = split_dataset(spark, write(text), folder)
    assert summary["total"] == 10
    assert read_part_files(summary["outputs"]["quarantine"])[1] == [
        ("", "", "missing_label")
    ]


def test_split_writes_summary_for_high_cardinality_labels(spark, write, folder):
    labels = range(-5, 59_995)
    split_dataset(
        spark, write("label,pixels\n" + "".join(f"{n},1\n" for n in labels)), folder
    )
    counts = json.loads(Path(folder, "summary.json").read_text())["class_counts"]
    assert list(counts["all"].items()) == [(str(n), 1) for n in labels]
    assert sum(len(counts[split]) for split in SPLITS) == 60_000


@pytest.mark.parametrize("reader", [csv.read_written, csv.read_csv])
def test_arbitrary_text_round_trips(spark, folder, reader):
    # Generate random values with a high density of CSV special characters.
    rng, tokens = random.Random(2), [*'"\\,;# \t\n\r\0é\ufeffa', "\r\n", "NA"]
    texts = ["".join(rng.choices(tokens, k=n % 6)) for n in range(4000)]
    rows = list(zip(texts, map(str, range(4000)), reversed(texts)))
    csv.write_csv(spark.createDataFrame(rows, "a string, n string, b string"), folder)
    assert set(reader(spark, folder).collect()) == {
        (a or None, n, b or None) for a, n, b in rows
    }


def test_large_partition_is_written_as_small_part_files(spark, folder, monkeypatch):
    monkeypatch.setattr(csv, "PART_BYTES", 20_000)
    records = [
        (str(n), SPLITS[n % 3], "1\n2 " * 250 if n < 300 else "1") for n in range(900)
    ]
    df = spark.createDataFrame(
        records, "id string, split string, pixels string"
    ).coalesce(1)
    csv.write_splits(df, folder)
    expected = {
        csv.split_path(folder, name): records[n::3] for n, name in enumerate(SPLITS)
    }
    for path, expected_records in (
        expected | {csv.write_with_split(df, folder): records}
    ).items():
        assert (
            15_000
            < max(part.stat().st_size for part in Path(path).glob("part-*"))
            < 22_000
        )
        assert read_part_files(path) == (("id", "split", "pixels"), expected_records)
        assert sorted(csv.read_written(spark, path).collect()) == sorted(
            expected_records
        )


def test_timestamps_preserve_microsecond_precision(spark, folder):
    csv.write_csv(spark.sql("SELECT timestamp_micros(1772400000123456) AS at"), folder)
    micros_df = csv.read_written(spark, folder).selectExpr("unix_micros(timestamp(at))")
    assert micros_df.first()[0] == 1772400000123456


def test_split_dataset_writes_every_output(spark, write, folder):
    header = ("a.b`c", "Emotion_ID", "Split", "pixels", "pos")
    valid = [(f'x,"{n}"\n', f"class_{n % 3}", "old", f"{n} 1", "") for n in range(60)]
    valid.append(("lonely", "-7", "old", "1", ""))
    invalid = {
        ("r", "NA", "", "", ""): "missing_label",
        ("s", "1", "", "null", ""): "missing_pixels",
        ("t", "happy", "", "1", ""): "bad_label",
    }
    with open(path := write(""), "w", newline="") as csv_file:
        standard_csv.writer(csv_file, delimiter=";").writerows(
            [header, *valid, *invalid]
        )
    split_dataset(spark, write("label,pixels\n" + "9,9\n" * 50, "earlier.csv"), folder)
    summary = split_dataset(spark, path, folder)

    labels = plain.coerce_labels([record[1] for record in valid])
    coerced = [
        (record[0], str(label), *record[2:]) for record, label in zip(valid, labels)
    ]
    parts = {split: read_part_files(summary["outputs"][split]) for split in SPLITS}
    assigned = [(split, record) for split in SPLITS for record in parts[split][1]]
    assert {part[0] for part in parts.values()} == {header}
    assert sorted(record for _, record in assigned) == sorted(coerced)
    assert Counter(
        (split, int(record[1])) for split, record in assigned
    ) == plain.quotas(labels)

    combined_header, combined = read_part_files(f"{folder}/combined")
    assert combined_header == header
    assert sorted(combined) == sorted((*r[:2], split, *r[3:]) for split, r in assigned)
    assert {
        r[:-1]: r[-1] for r in read_part_files(f"{folder}/quarantine")[1]
    } == invalid
    assert json.loads(Path(folder, "classes.json").read_text()) == {
        "classes": [0, 1, 2, 7],
        "class_to_index": {"0": 0, "1": 1, "2": 2, "7": 7},
    }
    saved_summary = json.loads(Path(folder, "summary.json").read_text())
    class_counts = saved_summary.pop("class_counts")
    assert saved_summary == summary
    assert summary["columns"] == {"label": "Emotion_ID", "pixels": "pixels"}
    assert (summary["total"], summary["split_sizes"]) == (
        61,
        {"train": 42, "val": 9, "test": 10},
    )
    assert class_counts.pop("all") == {"0": 20, "1": 20, "2": 20, "7": 1}
    assert class_counts == {
        name: Counter(r[1] for r in parts[name][1]) for name in SPLITS
    }


@pytest.mark.parametrize("n_classes", [None, 3])
def test_split_rescans_records_only_to_assign_write_and_count(
    spark, write, folder, monkeypatch, n_classes
):
    rows_read = spark.sparkContext.accumulator(0)
    materialize = storage.materialize

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def materialize_with_counter(df):
        stored = materialize(df)
        return (
            stored.mapInArrow(count_rows, stored.schema)
            if "fault" in df.columns
            else stored
        )

    monkeypatch.setattr(storage, "materialize", materialize_with_counter)
    path = write("label,pixels\n,1\n" + "".join(f"{n % 3},{n}\n" for n in range(99)))
    assert split_dataset(spark, path, folder, n_classes=n_classes)["total"] == 99
    # Two passes find the split boundaries, three write files, and one counts the classes.
    assert rows_read.value == 6 * 100


@pytest.mark.parametrize(
    ("lines", "labels", "faults"),
    [
        ([], [], []),
        ([",", "1,"], [], ["missing_label", "missing_pixels"]),
        (["-1,1", "-1,1", "x2,", "x,1"], ["-1", "-1"], ["bad_label", "missing_pixels"]),
        (["-2147483648,1", "2.9,1"], ["-2147483648", "2"], []),
        (
            ["-2147483648,1", "-1,1", "x2,1", ",1"],
            ["1", "2"],
            ["bad_label", "missing_label"],
        ),
    ],
    ids=[
        "no rows",
        "all refused",
        "refused rows set no rule",
        "sign kept",
        "sign lost",
    ],
)
def test_edge_case_records_are_labelled_or_quarantined(
    spark, write, folder, lines, labels, faults
):
    summary = split_dataset(spark, write("\n".join(["label,pixels", *lines])), folder)
    outputs = summary["outputs"]
    assert summary["total"] == len(labels)
    assert (
        sorted(record[0] for record in read_part_files(outputs["combined"])[1])
        == labels
    )
    assert (
        sorted(record[-1] for record in read_part_files(outputs["quarantine"])[1])
        == faults
    )


def test_split_sizes_part_files_from_valid_rows_only(spark, write, folder, monkeypatch):
    monkeypatch.setattr(csv, "PART_BYTES", 20_000)
    valid = "".join(f"{n % 3},{'1 ' * 500 if n < 300 else 1}\n" for n in range(900))
    unlabelled = "," + "1 " * 50_000
    outputs = split_dataset(spark, write(f"label,pixels\n{valid}{unlabelled}"), folder)[
        "outputs"
    ]
    for name in (*SPLITS, "combined"):
        sizes = [part.stat().st_size for part in Path(outputs[name]).glob("part-*")]
        assert 15_000 < max(sizes) < 22_000


def test_shuffle_changes_row_order_but_not_split_membership(spark, write, folder):
    path = write("label,pixels\n" + "".join(f"{n // 50},{n}\n" for n in range(100)))
    unshuffled, shuffled = (
        read_part_files(
            split_dataset(spark, path, folder, shuffle=shuffle)["outputs"]["train"]
        )[1]
        for shuffle in (False, True)
    )
    assert sorted(unshuffled) == sorted(shuffled)
    assert [label for label, _ in shuffled] != sorted(label for label, _ in shuffled)


def test_empty_split_is_written_with_header(spark, write, folder):
    outputs = split_dataset(spark, write("label,pixels\n1,2\n"), folder)["outputs"]
    assert read_part_files(outputs["train"]) == (("label", "pixels"), [])
    assert read_part_files(outputs["test"]) == (("label", "pixels"), [("1", "2")])


@pytest.mark.parametrize(
    ("last_line", "complaint"),
    [(",1\n", "Record 30 .* missing_label"), ("2,1\n", "too few rows")],
)
def test_strict_split_fails_before_writing(spark, write, folder, last_line, complaint):
    path = write("label,pixels\n" + "1,1\n" * 30 + last_line)
    with pytest.raises(ValueError, match=complaint):
        split_dataset(spark, path, folder, strict=True)
    assert not Path(folder).exists()
