"""Test bin completion against exhaustive search and check that packed sequences round-trip."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mienframe.llm import queries
from mienframe.llm.bin_completion import best_fit_decreasing, complete_bins, lower_bound
from mienframe.llm.packing import pack_pieces, assemble_sequences
from mienframe.llm.tokenizing import CachingEncoder, tokenize_documents
from tests.llm.plain import generate_text


def optimal_bin_count(sizes, capacity):
    """Return the minimum bin count by minimizing (bin count, last bin's load) for each subset."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        subproblems = [
            (size, *best[subset ^ 1 << i])
            for i, size in enumerate(sizes)
            if subset >> i & 1
        ]
        best.append(
            min(
                (n, s + used) if s + used <= capacity else (n + 1, s)
                for s, n, used in subproblems
            )
        )
    return best[-1][0]


def assert_valid_packing(bins, sizes, capacity):
    assert Counter(size for bin_items in bins for size in bin_items) == Counter(sizes)
    assert all(0 < sum(bin_items) <= capacity for bin_items in bins)


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    rng, n_improved = random.Random(0), 0
    for _ in range(1500):
        capacity = rng.randint(10, 40)
        max_size = rng.choice([capacity // 2, capacity // 2 + 2, capacity])
        sizes = [rng.randint(capacity // 6, max_size) for _ in range(rng.randrange(10))]
        bins = complete_bins(sizes, capacity, 10**6)
        assert_valid_packing(bins, sizes, capacity)
        assert (
            lower_bound(sizes, capacity)
            <= len(bins)
            == optimal_bin_count(sizes, capacity)
        )
        n_improved += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert n_improved >= 10


@given(st.lists(st.integers(1, 64), max_size=200), st.integers(0, 2000))
def test_packing_is_valid_and_no_worse_than_best_fit_for_any_budget(sizes, max_steps):
    bins = complete_bins(sizes, 64, max_steps)
    assert_valid_packing(bins, sizes, 64)
    assert len(bins) <= len(best_fit_decreasing(sizes, 64))


def test_bin_completion_outperforms_best_fit_on_medium_documents():
    sizes = random.Random(1).choices(range(300, 900), k=3000)
    min_bins = lower_bound(sizes, 2048)
    best_fit_bins = len(best_fit_decreasing(sizes, 2048))
    assert (
        len(complete_bins(sizes, 2048, 550_000)) - min_bins
        <= (best_fit_bins - min_bins) / 2
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_encoder_matches_reference_tokenizer(tokenizer_file, name):
    fragments = [*" \t\n\r\v\x1c\x85\xa0́ 'sΣİ9é.😀\0", "word", "<|endoftext|>", "'ll"]
    rng = random.Random(0)
    tokenizer_json = Path(tokenizer_file).with_name(name).read_text()
    texts = ["".join(rng.choices(fragments, k=n % 30)) for n in range(2000)]
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    actual = CachingEncoder(tokenizer_json)(
        pa.array(["skipped", *texts])[1:]
    ).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == [
        enc.ids for enc in encodings
    ]


def test_packing_plan_places_every_piece_without_gaps(
    documents, odd_rows, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    rows = [*odd_rows, (20, "a " * 2047), (21, "a " * 2048)]
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            piece = ids[start : start + 2048]
            expected.append((doc_id, piece_index, start, len(piece), zlib.crc32(piece)))
    plan = queries.build_packing_plan(documents(rows)).orderBy("offset").collect()
    sequence_lengths = defaultdict(int)
    assert Counter(row[:5] for row in plan) == Counter(expected)
    for row in plan:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 2048
    assert len(sequence_lengths) == lower_bound([row.length for row in plan], 2048)
    assert queries.build_packing_plan(documents([])).isEmpty()


def test_sequences_preserve_token_ids_regardless_of_partitioning(
    documents, tokenizer_file
):
    texts = {n: generate_text(n, n % 20) for n in range(300)}
    pieces_df = tokenize_documents(
        documents(texts.items()), tokenizer_file, capacity=128, end_id=7
    )
    single_partition_rows, multi_partition_rows = (
        sorted(
            assemble_sequences(
                pack_pieces(pieces_df.repartition(n), 128, shard_pieces=100)
            ).collect()
        )
        for n in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows
    assert sorted(
        doc_id for row in single_partition_rows for doc_id in row.doc_ids
    ) == list(texts)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for row in single_partition_rows:
        pieces = [
            [*tokenizer.encode(texts[n], add_special_tokens=False).ids, 7]
            for n in row.doc_ids
        ]
        assert np.frombuffer(row.ids, "<u4").tolist() == [
            token_id for piece in pieces for token_id in piece
        ]
