"""Split labelled CSV data into train, validation and test files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from mienframe import storage
from mienframe.defaults import SEED, SPLIT_FRACTIONS, SPLITS
from mienframe.functions.csv_text import format_record
from mienframe.functions.expressions import named
from mienframe.functions.labels import (
    coerce_label,
    extract_label,
    is_missing,
    is_plain_number,
)
from mienframe.functions.pixels import decode_pixels
from mienframe.functions.randomness import random_key
from mienframe.operators import classes
from mienframe.operators.deliveries import parse_records_for_split
from mienframe.operators.joins import lookup_join, materialize_and_cache
from mienframe.operators.splitting import (
    SplitRatios,
    is_too_small_to_stratify,
    compute_split_quotas,
    stratified_split,
)
from mienframe.operators.validation import coerce_labels, is_valid_class
from mienframe.sources import csv
from mienframe.sources.files import write_lines
from mienframe.sources.summaries import write_summary

INPUT_RECORD = "input_record"


def _rejection_reason(label: Column, pixels: Column, n_classes: int | None) -> Column:
    reason = (
        when(is_missing(label), "missing_label")
        .when(is_missing(pixels), "missing_pixels")
        .when(extract_label(label).isNull(), "bad_label")
    )
    if n_classes is None:
        return reason
    is_unknown_class = ~is_valid_class(extract_label(label), n_classes)
    return reason.when(is_unknown_class, "unknown_class").when(
        decode_pixels(pixels).isNull(), "bad_pixels"
    )


def _materialize_with_stats(
    records: DataFrame, label_column: str
) -> tuple[DataFrame, dict]:
    """Materialize the records and, in the same pass, collect stats on those with no ``fault``.

    The stats are ``numeric`` (all labels in ``label_column`` are plain numbers), ``overflows``
    (any label overflows when parsed without its sign) and ``width`` (the estimated record size
    in bytes, including the row position and a split name).
    """
    is_valid = isnull("fault")
    observation = Observation()
    record_bytes = csv.estimate_record_bytes(
        [*map(col, records.drop("fault").columns), lit("train")]
    )
    # Observe plain columns, since each task sends the observed expressions back with its metrics.
    metric_columns = {
        "numeric": when(is_valid, is_plain_number(label_column)),
        "overflows": is_valid & isnull(coerce_label(label_column, lit(False))),
        "width": when(is_valid, record_bytes),
    }
    observed_df = records.withColumns(metric_columns).observe(
        observation,
        bool_and("numeric").alias("numeric"),
        bool_or("overflows").alias("overflows"),
        csv.weighted_mean_record_bytes(col("width")).alias("width"),
    )
    materialized_df = storage.materialize(observed_df.drop(*metric_columns))
    return materialized_df, observation.get


def _validate_records(
    source_df: DataFrame,
    roles: csv.ColumnRoles,
    aliases: dict[str, str],
    n_classes: int | None,
) -> tuple[DataFrame, DataFrame, float]:
    """Return valid records with ``label`` and rejected records with ``fault``, both with ``pos``.

    The third value is the estimated size in bytes of a valid record when written.
    """
    reason = _rejection_reason(
        named(roles.label), named(roles.pixels), n_classes
    ).alias("fault")
    aliased_columns = [named(name).alias(alias) for name, alias in aliases.items()]
    indexed_df = source_df.select(col("_order").alias("pos"), reason, *aliased_columns)
    records, stats = _materialize_with_stats(indexed_df, aliases[roles.label])
    valid_df = records.filter(isnull("fault"))
    rejected_df = records.filter(isnotnull("fault"))
    if n_classes is None:
        labelled_df = coerce_labels(
            valid_df, text=aliases[roles.label], numeric=bool(stats["numeric"])
        )
    else:
        labelled_df = valid_df.withColumn("label", extract_label(aliases[roles.label]))
    # A label can overflow 32 bits when the column's coercion rule drops its sign.
    if stats["overflows"]:
        overflow_df = labelled_df.filter(isnull("label")).withColumn(
            "fault", lit("bad_label")
        )
        rejected_df = rejected_df.union(overflow_df.select(rejected_df.columns))
    return labelled_df.filter(isnotnull("label")), rejected_df, stats["width"]


def _restore_input_columns(
    aliases: dict[str, str], **extra_columns: str
) -> list[Column]:
    """Restore the input column names and add ``extra_columns``, replacing any of the same name."""
    original_names = {name.lower(): name for name in aliases}
    columns = aliases | {
        original_names.get(name, name): column for name, column in extra_columns.items()
    }
    return [col(column).alias(name) for name, column in columns.items()]


def _require_splittable(
    rejected_df: DataFrame, valid_df: DataFrame, ratios: SplitRatios
) -> None:
    first_rejected = rejected_df.select("pos", "fault").orderBy("pos").first()
    if first_rejected:
        raise ValueError(
            f"Record {first_rejected.pos} cannot be split: {first_rejected.fault}."
        )
    quotas = compute_split_quotas(classes.class_counts(valid_df), shares=ratios)
    if quotas.agg(coalesce(is_too_small_to_stratify(), lit(True))).first()[0]:
        raise ValueError("Some class has too few rows to appear in every split.")


def split_dataset(
    spark: SparkSession,
    input_csv: str,
    output: str,
    ratios: SplitRatios = SPLIT_FRACTIONS,
    seed: int = SEED,
    *,
    strict: bool = False,
    shuffle: bool = False,
    n_classes: int | None = None,
    numbered: bool = False,
    compress: bool = False,
) -> dict:
    """Write a stratified split of one CSV dataset to ``output`` and return a summary.

    The outputs are ``splits`` (one CSV dataset per split, with all input columns and integer
    labels), ``combined`` (all splits with a ``split`` column), ``quarantine`` (rejected rows with
    reasons), ``classes.json`` and, written last, ``summary.json`` (the returned summary plus
    class counts). A rerun overwrites all five.

    ``strict`` raises before writing if a row is rejected or a class is too small to stratify.
    ``shuffle`` writes rows in random order, which requires a full shuffle. ``n_classes`` also
    rejects rows with an out-of-range label or undecodable pixels. ``numbered`` adds an
    ``input_record`` column with each row's zero-based input position. ``compress`` gzips the
    CSV part files, which otherwise total twice the size of the input.
    """
    source_df = csv.read_csv(spark, input_csv, ordered=True)
    roles = csv.find_column_roles(source_df, "splitter")
    # Alias input columns by position so their names cannot collide with internal columns.
    aliases = {
        name: f"cell_{index}"
        for index, name in enumerate(source_df.drop("_order").columns)
    }
    valid_df, rejected_df, record_bytes = _validate_records(
        source_df, roles, aliases, n_classes
    )
    if strict:
        _require_splittable(rejected_df, valid_df, ratios)
    split_df = stratified_split(valid_df, "pos", shares=ratios, seed=seed)

    ordered_df = (
        split_df.orderBy(random_key(seed, "split order", "pos"))
        if shuffle
        else split_df
    )
    typed_aliases = aliases | {roles.label: "label"}
    extra_columns = {INPUT_RECORD: "pos"} if numbered else {}
    paths = {split: csv.split_path(output, split) for split in SPLITS}
    columns = _restore_input_columns(typed_aliases, **extra_columns)
    csv.write_splits(
        ordered_df, output, columns=columns, compress=compress, width=record_bytes
    )
    combined_df = ordered_df.select(
        _restore_input_columns(typed_aliases, **extra_columns, split="split")
    )
    paths["combined"] = csv.write_with_split(
        combined_df, output, compress, record_bytes
    )
    paths["quarantine"], paths["classes"] = (
        f"{output}/quarantine",
        f"{output}/classes.json",
    )
    quarantine_df = rejected_df.select(
        _restore_input_columns(aliases, **extra_columns, quarantine_reason="fault")
    )
    csv.write_csv(quarantine_df, paths["quarantine"], compress=compress)

    distribution = materialize_and_cache(classes.class_distribution(split_df))
    manifest = (
        classes.class_manifests(distribution).select(classes.manifest_json()).first()[0]
    )
    storage.write_bytes(spark, paths["classes"], manifest.encode())
    details = {"input": input_csv, "columns": roles._asdict(), "outputs": paths}
    return write_summary(distribution, output, details)


def _split_report(records: DataFrame, id_column: str, ratios: SplitRatios) -> DataFrame:
    is_ok = col("file_status") == "ok"
    counts = classes.class_counts(records.filter(is_ok), [id_column])
    quota_text = format_string("%s:%s/%s/%s", "label", "n_train", "n_val", "n_test")
    sorted_quotas = sort_array(collect_list(struct("label", quota_text.alias("text"))))
    aggregations = {f"n_{split}": F.sum(f"n_{split}") for split in SPLITS}
    aggregations["class_counts"] = array_join(sorted_quotas["text"], " ")
    can_stratify = ~is_too_small_to_stratify()
    file_stats_df = (
        compute_split_quotas(counts, [id_column], ratios)
        .groupBy(id_column)
        .agg(
            when(can_stratify, "ok").otherwise("too_small").alias("status"),
            *(
                when(can_stratify, value).alias(name)
                for name, value in aggregations.items()
            ),
        )
    )
    rejected_df = records.filter(~is_ok).select(
        id_column, col("file_status").alias("status")
    )
    return file_stats_df.unionByName(rejected_df, allowMissingColumns=True)


def split_csv_files(
    files: DataFrame,
    output: str,
    id_column: str = "file_id",
    ratios: SplitRatios = SPLIT_FRACTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Split each delivered file independently and return a report with one row per file.

    Each accepted file gets a ``data_sets/<id>`` folder containing ``classes.json`` plus
    ``train.csv``, ``val.csv`` and ``test.csv`` with the original header. A rejected file appears
    only in the ``report`` table, with the reason. A rerun overwrites files but does not delete
    stale ones, so use ``report`` to identify the current folders.
    """
    records = storage.materialize(
        parse_records_for_split(files.select(id_column, "content"))
    )
    report = storage.write_table(
        _split_report(records, id_column, ratios), f"{output}/report"
    )
    valid_file_ids = report.filter(col("status") == "ok").select(id_column)
    valid_df = lookup_join(records, valid_file_ids, [id_column], salt_by="record_no")
    split_df = stratified_split(valid_df, "record_no", [id_column], ratios, seed)

    def build_lines(
        df: DataFrame, name: Column, line_no: Column, line: Column
    ) -> DataFrame:
        file_name = format_string("%s/%s", id_column, name).alias("file_name")
        return df.select(file_name, line_no.alias("line_no"), line.alias("line"))

    # Schemas differ between files, so format the lines here instead of using the CSV writer.
    csv_name = concat("split", lit(".csv"))
    header_line_no = lit(-1)
    first_records = valid_df.filter(col("record_no") == 0)
    headers = first_records.withColumn("split", explode(lit(list(SPLITS))))
    manifests = classes.class_manifests(valid_df, [id_column])
    write_lines(
        build_lines(split_df, csv_name, col("record_no"), format_record("cells"))
        .union(build_lines(headers, csv_name, header_line_no, format_record("header")))
        .union(
            build_lines(
                manifests, lit("classes.json"), header_line_no, classes.manifest_json()
            )
        ),
        f"{output}/data_sets",
    )
    return report
