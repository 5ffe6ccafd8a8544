"""Write a JSON summary of a dataset's splits, for any number of classes."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, format_string, lit, when

from mienframe.defaults import SPLITS
from mienframe.operators.sizing import create_local_dataframe
from mienframe.sources.files import write_lines

_SECTIONS = ("all", *SPLITS)
# Each class count is ordered by line_no = section index * stride + label.
_SECTION_LINE_STRIDE = 1 << 34


def write_summary(
    distribution: DataFrame, folder: str, details: Mapping | None = None
) -> dict:
    """Write ``<folder>/summary.json`` from a ``class_distribution``, and return its head.

    The head holds ``details``, the ``total`` and the ``split_sizes``. A task streams the
    ``class_counts`` of each split into the file after it, so they are never held in memory.
    """
    stats_df = distribution.groupBy("split").agg(
        F.sum("n").alias("n"), F.max("label").alias("last")
    )
    split_stats = {row.split: row for row in stats_df.collect()}
    sizes = {
        split: split_stats[split].n if split in split_stats else 0
        for split in _SECTIONS
    }
    header = {**(details or {}), "total": sizes.pop("all"), "split_sizes": sizes}

    prefix = (
        json.dumps(header, indent=2, ensure_ascii=False)[:-2] + ',\n  "class_counts": {'
    )
    wrapper_lines = []
    for index, split in enumerate(_SECTIONS):
        wrapper_lines.append(
            (
                index * _SECTION_LINE_STRIDE - _SECTION_LINE_STRIDE // 2,
                f'{prefix}\n    "{split}": {{',
            )
        )
        prefix = "    },"
    wrapper_lines.append((len(_SECTIONS) * _SECTION_LINE_STRIDE, "    }\n  }\n}"))

    section_index = array_position(lit(list(_SECTIONS)), col("split")) - 1
    max_labels = lit(
        [split_stats[split].last if split in split_stats else 0 for split in _SECTIONS]
    )
    comma = when(col("label") < max_labels[section_index], ",").otherwise("")
    count_lines = distribution.select(
        (section_index * _SECTION_LINE_STRIDE + col("label")).alias("line_no"),
        format_string('      "%s": %s%s', "label", "n", comma).alias("line"),
    )
    lines = count_lines.union(
        create_local_dataframe(
            distribution.sparkSession, wrapper_lines, "line_no bigint, line string"
        )
    )
    write_lines(lines.withColumn("file_name", lit("summary.json")), folder)
    return header
