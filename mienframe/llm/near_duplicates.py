"""Near-duplicate document clustering using LSH over banded DartMinHash signatures.

Each text is represented as a multiset of word shingles, ignoring case and punctuation. Two texts
are linked if their weighted Jaccard similarity meets a threshold, and a cluster is a connected
component of the resulting graph. No step compares all pairs within a bucket:

1. Exact duplicates are collapsed into one text.
2. Each text is compared with the *hub* of each of its buckets, the member with the most bucket
   collisions. Among near duplicates the hub approximates the original, so this finds most edges in
   linear time. The resulting components are the initial clusters (the ``family`` column).
3. Where a bucket still spans several clusters, prefix and positional filtering generate exactly
   those cross-cluster pairs that could meet the threshold.

Every edge is verified against the full texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    max_by,
    row_number,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from mienframe.functions.expressions import named
from mienframe.llm.arrays import (
    combine_hashes,
    to_list_array,
    group_indices,
    concat_ranges,
)
from mienframe.llm.components import connected_components
from mienframe.llm.darts import band_keys, dart_signatures
from mienframe.llm.texts import Words, map_texts, or_empty
from mienframe.operators.joins import lookup_join, salted_join, store
from mienframe.storage import materialize

# Prevents floating-point error from rejecting a value that is exactly on a bound.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters.

    A pair with similarity s shares no bucket with probability ``(1 - s**band_rows)**n_bands``,
    which by default is three in a million at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_rows: int = 5

    def _multisets(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct shingles, with their counts and text indices."""
        shingles, bounds = Words(texts).shingles(self.shingle_words)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        text_indices = group_indices(np.diff(bounds))
        is_new = (shingles != np.roll(shingles, 1)) | (
            np.diff(text_indices, prepend=-1) > 0
        )
        starts = np.flatnonzero(is_new)
        return (
            shingles[starts],
            np.diff(starts, append=len(shingles)),
            text_indices[starts],
        )

    def buckets(self, texts: Sequence[str]) -> pa.Array:
        n_hashes = self.n_bands * self.band_rows
        signatures = dart_signatures(*self._multisets(texts), len(texts), n_hashes)
        non_empty = np.flatnonzero(np.isfinite(signatures[:, 0]))
        keys = band_keys(signatures[non_empty], self.n_bands)
        return to_list_array(
            np.repeat(non_empty, self.n_bands), len(texts), keys.ravel()
        )

    def tokens(self, texts: Sequence[str]) -> pa.Array:
        """Number shingles by occurrence, giving sets with the same similarity as the multisets."""
        shingles, counts, text_indices = self._multisets(texts)
        tokens = combine_hashes(np.repeat(shingles, counts), concat_ranges(0, counts))
        return to_list_array(
            np.repeat(text_indices, counts), len(texts), tokens.view(np.int64)
        )

    def are_linked(self, left: Sequence[str], right: Sequence[str]) -> pa.Array:
        unique_texts = list({*left, *right})
        tokens = self.tokens(unique_texts).to_numpy(zero_copy_only=False)
        token_sets = dict(zip(unique_texts, tokens, strict=True))
        is_similar = []
        for a, b in zip(
            map(token_sets.get, left), map(token_sets.get, right), strict=True
        ):
            overlap = len(np.intersect1d(a, b, assume_unique=True))
            is_similar.append(
                overlap >= self.threshold * (len(a) + len(b) - overlap) - _TOLERANCE
            )
        return pa.array(is_similar)


def _verified(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the ``pairs`` (id, partner) that meet the threshold. Salting handles partner skew."""
    pairs = materialize(pairs)
    partners = pairs.groupBy("partner").agg(count("*").alias("n"))
    partners = partners.join(
        texts.toDF("partner", "partner_text").hint("merge"), "partner"
    )
    pairs_with_text = pairs.join(texts.hint("merge"), "id")
    text_pairs = salted_join(
        pairs_with_text, materialize(partners), ["partner"], "id", counts="n"
    )
    verified = text_pairs.filter(
        map_texts(likeness.are_linked, "boolean", "text", "partner_text")
    )
    return materialize(verified.select(pairs.columns))


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return (id, bucket, standing) for multi-text buckets; ``standing`` ranks by centrality."""
    members = sketches.select("id", explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("n")).filter("n > 1")
    n_collisions = F.sum(col("n") - 1).over(Window.partitionBy("id"))
    shared_buckets = lookup_join(members, bucket_sizes, ["bucket"], "id", counts="n")
    centrality = struct(n_collisions.alias("company"), "id")
    return materialize(
        shared_buckets.select("id", "bucket", centrality.alias("standing"))
    )


def _get_non_hub_members(members: DataFrame) -> DataFrame:
    """Return each bucket's non-hub members, with the hub's centrality and id in ``hub``."""
    hubs = members.groupBy("bucket").agg(
        F.max("standing").alias("hub"), count("*").alias("n")
    )
    joined = lookup_join(members, hubs, ["bucket"], "id", counts="n")
    return joined.filter("id != hub.id").drop("n")


def _get_unresolved_members(non_hub_members: DataFrame, clusters: Stored) -> DataFrame:
    """Return (id, family, company) for non-hub members of buckets that span several clusters."""
    labeled = lookup_join(non_hub_members, clusters, ["id"], "id", "left").select(
        "id", "bucket", coalesce("root", "id").alias("family"), "standing.company"
    )
    mixed_buckets = _find_multi_cluster_keys(labeled, "bucket").select("bucket", "n")
    return (
        lookup_join(labeled, mixed_buckets, ["bucket"], "id", counts="n")
        .drop("bucket", "n")
        .distinct()
    )


def _find_multi_cluster_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return keys shared by several clusters, with their row count and most central cluster."""
    key_stats = rows.groupBy(key).agg(
        count("*").alias("n"),
        max_by("family", "company").alias("main"),
        (F.min("family") < F.max("family")).alias("several"),
    )
    return key_stats.filter("several").drop("several")


def _generate_candidate_pairs(
    texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return all cross-cluster pairs of ``texts`` (id, family, text) that could be similar enough.

    Each text's tokens are ordered from rare to common. If a pair's first shared token has ``left``
    tokens remaining, the overlap is at most that many, which bounds the partner's size by
    ``reach``. Texts are grouped into cells by token, size and reach. Cells are joined before texts
    are, which avoids pairing the many texts that only share a passage or are in the same cluster.
    """
    token_sets = texts.withColumn(
        "set", map_texts(likeness.tokens, "array<bigint>", "text")
    ).drop("text")
    tokens = materialize(token_sets).select(
        "id",
        "family",
        "company",
        size("set").alias("size"),
        explode("set").alias("token"),
    )
    shared_tokens = lookup_join(
        tokens, _find_multi_cluster_keys(tokens, "token"), ["token"], "id", counts="n"
    )
    n_remaining = row_number().over(
        Window.partitionBy("id").orderBy(desc("n"), "token")
    )
    max_size = floor(
        col("left") * (1 + 1 / likeness.threshold) - col("size") + _TOLERANCE
    )
    is_outside_main = col("family") != col("main")
    cell = struct(
        "token", "size", max_size.alias("reach"), is_outside_main.alias("outside")
    )
    prefixes = materialize(
        shared_tokens.withColumn("left", n_remaining)
        .filter(col("left") >= likeness.threshold * col("size") - _TOLERANCE)
        .select("id", "family", cell.alias("cell"))
    )

    cells = prefixes.groupBy("cell").agg(count("*").alias("n"))
    join_expr = "cell.token = other.token AND cell.size <= other.reach AND other.size <= cell.reach"
    cell_pairs = cells.filter("cell.outside").join(
        cells.toDF("other", "n_other"), expr(join_expr)
    )
    probes = lookup_join(prefixes, cell_pairs, ["cell"], "id", counts="n")
    probes = probes.select("id", "family", "other", "n_other")
    partners = prefixes.toDF("partner", "partner_family", "other")
    return (
        lookup_join(partners, probes, ["other"], "partner", counts="n_other")
        .filter("family != partner_family AND (id < partner OR NOT other.outside)")
        .select("id", "partner")
        .distinct()
    )


def _find_cluster_roots(
    sketches: DataFrame, docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return (id, root) for each of the deduplicated ``sketches`` that is not a cluster root."""
    members = _find_shared_buckets(sketches)
    candidate_ids = members.select("id").distinct()
    texts = materialize(
        lookup_join(docs, candidate_ids, ["id"], "id", "left_semi").distinct()
    )
    non_hub_members = _get_non_hub_members(members)
    hub_pairs = non_hub_members.select("id", col("hub.id").alias("partner")).distinct()
    clusters = store(connected_components(_verified(hub_pairs, texts, likeness)))

    unresolved = store(_get_unresolved_members(non_hub_members, clusters))
    if not unresolved.n_rows:
        return clusters.rows
    pairs = _generate_candidate_pairs(
        lookup_join(texts, unresolved, ["id"], "id"), likeness
    )
    return connected_components(clusters.rows.union(_verified(pairs, texts, likeness)))


def cluster_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, class_id) for each row of ``docs`` (doc_id, text).

    ``class_id`` is the smallest id in the cluster. Texts without words cluster only with their
    exact duplicates, and null text is treated as empty. Texts shorter than a shingle are linked if
    their words are the same. Duplicate rows are preserved in the result. Rows with a null id are
    excluded from clustering and get a null ``class_id``.
    """
    texts = docs.select(col("doc_id").alias("id"), or_empty("text").alias("text"))
    digest = when(col("id").isNotNull(), unhex(sha2("text", 256)))
    buckets = map_texts(likeness.buckets, "array<bigint>", "text")
    sketches = materialize(
        texts.select("id", digest.alias("digest"), buckets.alias("buckets"))
    )

    duplicates = sketches.groupBy("digest").agg(
        F.min("id").alias("first"), count("*").alias("n")
    )
    duplicates = store(duplicates.filter("n > 1"))
    canonicalized = lookup_join(
        sketches, duplicates, ["digest"], "id", "left", counts="n"
    )
    canonicalized = canonicalized.withColumn("first", coalesce("first", "id"))
    roots = _find_cluster_roots(
        canonicalized.filter("id = first"), texts, likeness
    ).toDF("first", "root")

    duplicate_counts = duplicates.rows.groupBy("first").agg(F.sum("n").alias("n"))
    root_lookup = roots.join(duplicate_counts, "first", "left")
    result = lookup_join(
        canonicalized.select("id", "first"),
        root_lookup,
        ["first"],
        "id",
        "left",
        counts="n",
    )
    return result.select(
        col("id").alias("doc_id"), coalesce("root", "first").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, plus all rows with a null id."""
    clusters = cluster_duplicates(docs, likeness).groupBy("doc_id")
    clusters = clusters.agg(F.max("class_id").alias("class_id"), count("*").alias("n"))
    duplicates = materialize(clusters.filter("doc_id != class_id OR n > 1"))
    deduplicated = lookup_join(
        docs, duplicates.select("doc_id"), ["doc_id"], "doc_id", "left_anti"
    )
    repeated_roots = store(duplicates.filter("doc_id = class_id").select("doc_id"))
    if repeated_roots.n_rows:
        root_docs = lookup_join(docs, repeated_roots, ["doc_id"], "doc_id", "left_semi")
        deduplicated = deduplicated.union(root_docs.dropDuplicates(["doc_id", "text"]))
    return deduplicated.select(*map(named, docs.columns))
