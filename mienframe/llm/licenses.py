"""Detect license notices in documents using exact phrase matching and sentence templates."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_union,
    coalesce,
    col,
    collect_set,
    exists,
    from_json,
    inline,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from mienframe.llm.arrays import combine_hashes, to_list_array, to_struct_array
from mienframe.llm.containment import containment_join
from mienframe.llm.texts import Words, ascii_folding, map_texts
from mienframe.operators.joins import lookup_join
from mienframe.storage import materialize

LabelledTexts = Sequence[tuple[str, str]]

# Phrases that identify a license when their words appear consecutively.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# Sentences from standard public license notices, and their common short forms.
TEMPLATES = (
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved."),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor",
    ),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    ("bsd", "SPDX-License-Identifier: BSD Clause"),
    ("cc-by", "Licensed under CC BY"),
    ("cc-by", "licensed under a Creative Commons Attribution"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-nd", "licensed under a Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "under the terms of the GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

_SCAN_SCHEMA = """struct<n_words: bigint, phrases: array<struct<word: bigint, label: string>>,
    blocks: array<struct<start: bigint, end: bigint, tokens: array<int>>>>"""


def _hash_words(words: Words) -> np.ndarray:
    return combine_hashes(words.hashes, words.end - words.start)


def _find_block_starts(words: Words) -> np.ndarray:
    """Return each block's first word index. Lines are joined until one ends a sentence or paragraph."""
    newlines = np.flatnonzero(words.raw == ord("\n"))
    next_word, n_newlines = np.unique(
        np.searchsorted(words.start, newlines), return_counts=True
    )
    sentence_ends = np.flatnonzero(np.isin(words.raw, list(b".!?"), kind="sort"))
    is_sentence_start = np.zeros(len(words.start) + 1, bool)
    is_sentence_start[np.searchsorted(words.start, sentence_ends)] = is_sentence_start[
        words.bounds
    ] = True
    return next_word[(n_newlines > 1) | is_sentence_start[next_word]]


class _LicenseScanner:
    """Extracts phrase matches and per-block template tokens from texts."""

    def __init__(self, templates: LabelledTexts, phrases: LabelledTexts):
        words = Words([text for _, text in templates], ascii_folding)
        vocabulary, tokens = np.unique(_hash_words(words), return_inverse=True)
        self._vocabulary = pa.array(vocabulary)
        self.templates = [
            set(tokens[start:end].tolist()) for start, end in pairwise(words.bounds)
        ]
        self._phrases = [
            _hash_words(Words([text], ascii_folding)) for _, text in phrases
        ]
        self._labels = pa.array([label for label, _ in phrases], pa.string())

    def __call__(self, texts: Sequence[str]) -> pa.Array:
        words = Words(texts, ascii_folding)
        word_hashes = _hash_words(words)
        return to_struct_array(
            n_words=words.counts,
            phrases=self._places(words, word_hashes),
            blocks=self._blocks(words, word_hashes),
        )

    def _places(self, words: Words, word_hashes: np.ndarray) -> pa.Array:
        match_arrays = [np.zeros((0, 2), np.int64)]
        for phrase_id, phrase in enumerate(self._phrases):
            starts = np.flatnonzero(np.isin(word_hashes, phrase[:1]))
            starts = starts[
                starts + len(phrase) <= words.bounds[words.owner[starts] + 1]
            ]
            for offset, word_hash in enumerate(phrase):
                starts = starts[word_hashes[starts + offset] == word_hash]
            match_arrays.append(
                np.column_stack([starts, np.full_like(starts, phrase_id)])
            )
        starts, phrase_ids = np.unique(np.concatenate(match_arrays), axis=0).T
        matches = to_struct_array(
            word=starts - words.bounds[words.owner[starts]],
            label=self._labels.take(phrase_ids),
        )
        return to_list_array(words.owner[starts], words.n_texts, matches)

    def _blocks(self, words: Words, word_hashes: np.ndarray) -> pa.Array:
        tokens = pc.index_in(word_hashes, self._vocabulary).fill_null(-1).to_numpy()
        positions = np.flatnonzero(tokens >= 0)
        starts = _find_block_starts(words)
        packed_pairs = np.unique(
            (np.searchsorted(starts, positions, side="right") - 1) << 32
            | tokens[positions]
        )
        block_ids, block_idx = np.unique(packed_pairs >> 32, return_inverse=True)
        text_idx = words.owner[starts[block_ids]]
        blocks = to_struct_array(
            start=words.start[starts[block_ids]] - words.origin[text_idx],
            end=words.end[starts[block_ids + 1] - 1] - words.origin[text_idx],
            tokens=to_list_array(block_idx, len(block_ids), packed_pairs & 0xFFFFFFFF),
        )
        return to_list_array(text_idx, words.n_texts, blocks)


def _select_best_matches(matches_df: DataFrame) -> DataFrame:
    """Drop a block's template match if another matches better on the same words or a superset.

    For example, a CC BY-NC notice contains every word of CC BY but does not grant that license.
    """
    matches = collect_set(struct("template", "shared", "containment")).alias("fits")

    def is_dominated(match):
        return exists(
            "fits",
            lambda other: (size(array_except(match.shared, other.shared)) == 0)
            & (
                (size(other.shared) > size(match.shared))
                | (other.containment > match.containment)
            ),
        )

    best_matches = F.filter("fits", lambda match: ~is_dominated(match))
    return (
        matches_df.groupBy("block").agg(matches).select("block.*", inline(best_matches))
    )


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.85,
) -> DataFrame:
    """Return one row per row of ``docs`` (doc_id, text), with the licenses detected in its text.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z is lowercased.
    A block is a run of consecutive lines, ending at a line that ends a sentence or paragraph.

    - ``n_words``: the word count.
    - ``phrases``: each exact phrase match, with its first ``word`` index and ``label``.
    - ``notices``: each block containing at least a ``threshold`` fraction of a template's distinct
      words, with ``start``, ``end``, ``label`` and ``containment``.
    - ``labels``: the sorted, distinct labels from both lists.
    - ``score``: the maximum containment, or 0 if there are no notices.

    A null text has no words. Each row is matched on its own text, regardless of its id.
    """
    scanner = _LicenseScanner(templates, phrases)
    scan_result = map_texts(scanner, _SCAN_SCHEMA, "text").alias("reading")
    join_key = xxhash64("doc_id", "text").alias("key")
    scanned_df = materialize(
        docs.select("doc_id", join_key, scan_result).select(
            "doc_id", "key", "reading.*"
        )
    )
    blocks_df = scanned_df.select("key", inline("blocks"))
    blocks_df = blocks_df.select(struct("key", "start", "end").alias("block"), "tokens")

    template_labels = from_json(
        lit(json.dumps([label for label, _ in templates])), "array<string>"
    )
    notice = struct(
        "start", "end", template_labels[col("template")].alias("label"), "containment"
    )
    matches_df = _select_best_matches(
        containment_join(blocks_df, scanner.templates, threshold)
    )
    notices_df = matches_df.groupBy("key").agg(
        sort_array(collect_set(notice)).alias("notices")
    )
    joined_df = lookup_join(scanned_df, notices_df, ["key"], "key", "left")
    return joined_df.withColumn("notices", coalesce("notices", array())).select(
        "doc_id",
        "n_words",
        "phrases",
        "notices",
        sort_array(array_union("phrases.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
    )
