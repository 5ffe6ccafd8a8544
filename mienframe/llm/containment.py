"""An exact set-similarity join of text blocks to templates (Xiao, Wang, Lin and Yu, 2008)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    explode,
    from_json,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
)

from mienframe.operators.sizing import create_local_dataframe


def min_overlap(n_tokens: int, threshold: float) -> int:
    """Return the minimum number of template tokens a block must contain to match."""
    return max(math.ceil(threshold * n_tokens - 1e-9), 1)


def containment_join(
    blocks: DataFrame, templates: Sequence[set[int]], threshold: float
) -> DataFrame:
    """Join each template to the blocks containing at least a ``threshold`` fraction of its tokens.

    ``blocks`` is scanned twice. It needs a ``block`` column of any type and a ``tokens`` array of
    distinct, zero-based token IDs, limited to those that occur in some template. The result has
    one row per pair: ``block``, ``template`` (its index), ``shared`` (the common tokens as
    frequency ranks rather than token IDs) and ``containment``.

    Tokens are ranked by ascending frequency across all blocks. A pair is only compared if the
    block has a token from the template's prefix (prefix filter), enough tokens overall (length
    filter), and enough tokens from that position onward (positional filter).
    """
    spark = blocks.sparkSession
    token_counts = dict(
        blocks.select(explode("tokens")).groupBy("col").count().collect()
    )
    vocabulary = range(max(set().union(*templates), default=0) + 1)
    sorted_tokens = sorted(vocabulary, key=lambda token: token_counts.get(token, 0))
    rank_by_token = {token: rank for rank, token in enumerate(sorted_tokens)}

    prefix_rows = []
    for template_id, tokens in enumerate(templates):
        ranks, n_required = sorted(map(rank_by_token.get, tokens)), min_overlap(
            len(tokens), threshold
        )
        prefix_rows += [
            (rank, template_id, ranks, n_required)
            for rank in ranks[: len(ranks) - n_required + 1]
        ]
    prefix_index = create_local_dataframe(
        spark, prefix_rows, "rank int, template int, wanted array<int>, needed int"
    )
    min_tokens = min((n_required for *_, n_required in prefix_rows), default=1)

    ranks = from_json(
        lit(str([rank_by_token[token] for token in vocabulary])), "array<int>"
    )
    ranked_blocks = blocks.filter(size("tokens") >= min_tokens).select(
        "block",
        sort_array(transform("tokens", lambda token: ranks[token])).alias("ranks"),
    )
    prefix = F.slice("ranks", 1, size("ranks") - min_tokens + 1)
    probes = ranked_blocks.select("*", posexplode(prefix).alias("position", "rank"))
    return (
        probes.join(broadcast(prefix_index), "rank")
        .filter(size("ranks") - col("position") >= col("needed"))
        .withColumn("shared", array_intersect("ranks", "wanted"))
        # The join emits a pair once per shared prefix token; deduplicate by keeping the first.
        .filter((size("shared") >= col("needed")) & (get("shared", 0) == col("rank")))
        .withColumn("containment", size("shared") / size("wanted"))
        .select("block", "template", "shared", "containment")
    )
