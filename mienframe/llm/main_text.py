"""Extract the main content of a web page by classifying its text blocks with a decision tree."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    exists,
    get,
    inline,
    lit,
    struct,
    transform,
    xxhash64,
)

from mienframe.functions.expressions import ColumnOrName, let
from mienframe.llm import trees
from mienframe.llm.html_blocks import extract_text_blocks


def extract_block_features(html: ColumnOrName) -> Column:
    """Return each block's ``text`` and ``features``. Features of missing adjacent blocks are 0."""

    def featurize_blocks(blocks: Column, has_article_markup: Column) -> Column:
        def featurize_block(block: Column, i: Column) -> Column:
            features = {name: block[name] for name in ("region", "fenced", "heading")}
            features["page_marks_article"] = has_article_markup.cast("int")
            for prefix, offset in (("own", 0), ("previous", -1), ("next", 1)):
                for name in ("words", "link_density"):
                    features[f"{prefix}_{name}"] = coalesce(
                        get(blocks, i + offset)[name], lit(0)
                    )
            fields = (value.alias(name) for name, value in features.items())
            return struct(block.text.alias("text"), struct(*fields).alias("features"))

        return transform(blocks, featurize_block)

    def featurize_page(blocks: Column) -> Column:
        has_article_markup = exists(
            blocks, lambda block: (block.region > 0) & (block.fenced == 0)
        )
        return let(
            has_article_markup, lambda has_markup: featurize_blocks(blocks, has_markup)
        )

    return let(extract_text_blocks(html), featurize_page)


def build_training_blocks(pages_df: DataFrame) -> DataFrame:
    """Build a training set with the features and ``is_main`` label of each block in labelled pages.

    ``pages_df`` has columns ``html`` and ``main_blocks`` (the text of each article block).
    """
    blocks_df = pages_df.select("main_blocks", inline(extract_block_features("html")))
    is_main = coalesce(array_contains("main_blocks", col("text")), lit(False))
    return blocks_df.select("features.*", is_main.alias("is_main"))


def fit(
    blocks_df: DataFrame, max_rows: int = 100_000, max_depth: int = 8
) -> trees.Tree:
    """Fit a decision tree on at most ``max_rows`` distinct labelled blocks.

    Each leaf holds the fraction of its blocks that are main content. Rows with nulls are ignored,
    and a tree fitted on empty input rejects every block.
    """
    counts_df = blocks_df.dropna().groupBy(blocks_df.columns).count()
    table = counts_df.orderBy(xxhash64(*blocks_df.columns)).limit(max_rows).toArrow()
    features = {name: np.asarray(table[name], float) for name in table.column_names}
    is_main = features.pop("is_main")
    counts = features.pop("count")
    return trees.fit_tree(features, is_main * counts, counts, max_depth, ridge=1e-9)


def extract_main_text(html: ColumnOrName, tree: trees.Tree) -> Column:
    """Return the blocks classified as main content, joined by single spaces.

    Null pages and pages with no main content yield an empty string. Long pages are never truncated.
    """
    blocks = extract_block_features(html)
    main_blocks = F.filter(
        blocks, lambda block: trees.as_expression(tree, block.features) >= 0.5
    )
    return array_join(main_blocks["text"], " ")
