"""Tokenize documents and split the token ids into pieces that fit the maximum sequence length."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from mienframe.llm.arrays import (
    batch_by_cost,
    group_offsets,
    group_indices,
    concat_ranges,
)
from mienframe.llm.texts import or_empty
from mienframe.session import ship_package

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_CHUNK_BYTES = 4 << 20
_ENCODE_BATCH_SIZE = 1 << 17
_WORDS_PER_GROUP = 256
_SEPARATOR = " ^ "
_CACHE_BYTES = 24 << 20
_PROBE_TEXT = " One\ttwo's,  3.5\n\n(é) -x\r\n"


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word when that does not change the output.

    Caching is safe for tokenizers that split on whitespace and discard it, which is detected by
    encoding a probe text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._encode([_PROBE_TEXT]) == [
            b"".join(self._encode(_PROBE_TEXT.split()))
        ]
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
            for chunk in batch_by_cost(
                np.fromiter(map(len, texts), int) + 1, _ENCODE_BATCH_SIZE
            )
            for encoding in self._tokenizer.encode_batch_fast(
                texts[chunk], add_special_tokens=False
            )
        ]

    def _encode_together(self, words: Sequence[str]) -> list[bytes]:
        """Encode the words as one separator-delimited string and return each word's token ids.

        This halves the cost of encoding them individually, which remains the fallback when a word
        contains the separator token.
        """
        separator, encoded = self._encode([_SEPARATOR, _SEPARATOR.join([*words, ""])])
        is_separator = np.isin(
            np.frombuffer(encoded, TOKEN_ID_DTYPE),
            np.frombuffer(separator, TOKEN_ID_DTYPE),
        )
        ends = (np.flatnonzero(is_separator) * TOKEN_ID_DTYPE.itemsize).tolist()
        if len(ends) != len(words):
            return self._encode(list(words))
        return [
            encoded[a + len(separator) : b]
            for a, b in pairwise([-len(separator), *ends])
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, encoding only the cache misses.

        The cache is stored as two Arrow arrays, which use a fifth of the memory of a dict.
        """
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the newest entries, since frequent words tend to be cached first.
            retained = slice(len(self._words) * 3 // 4)
            self._words, self._ids = self._words[retained], self._ids[retained]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        uncached_words = words.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        groups = batched(
            uncached_words.to_numpy(zero_copy_only=False), _WORDS_PER_GROUP
        )
        token_ids = pa.array(
            chain.from_iterable(map(self._encode_together, groups)), pa.binary()
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, token_ids])
        return self._ids.take(cache_indices)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as bytes."""
        if not self._by_word:
            return pa.array(self._encode(texts.to_pylist()), pa.binary())
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        token_ids = self._encode_words(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, token_ids), pa.scalar(b"")
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    """Return one encoder per Python worker so that its word cache is reused across tasks."""
    return CachingEncoder(definition)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.Array, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids_with_eos = pc.binary_join_element_wise(
        token_ids, np.array(end_id, TOKEN_ID_DTYPE).tobytes(), b""
    )
    n_tokens = (
        pc.binary_length(ids_with_eos).to_numpy().astype(np.int64)
        // TOKEN_ID_DTYPE.itemsize
    )
    n_pieces = -(-n_tokens // capacity)
    doc_indices = group_indices(n_pieces)
    piece_indices = concat_ranges(0, n_pieces)
    lengths = np.minimum(n_tokens[doc_indices] - piece_indices * capacity, capacity)
    offsets = pa.py_buffer(
        (group_offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    )
    pieces = pa.Array.from_buffers(
        pa.binary(), len(piece_indices), [None, offsets, ids_with_eos.buffers()[2]]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pieces,
        }
    )


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) into ``PIECES_SCHEMA`` rows.

    The EOS token ``end_id`` is appended to each document. Only documents longer than ``capacity``
    tokens are split, into full-length pieces and a remainder. ``start`` is the piece's token offset
    in its document, and ``ids`` holds little-endian 32-bit integers. A null or empty text yields
    only ``end_id``, and duplicate rows yield duplicate pieces.
    ``tokenizer_file`` is a ``tokenizers`` JSON file that only needs to exist on the driver.
    """
    ship_package(docs.sparkSession)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = _get_encoder(definition)
        for batch in batches:
            for chunk in batch_by_cost(
                pc.binary_length(batch["text"]).to_numpy(), _CHUNK_BYTES
            ):
                yield _split_into_pieces(
                    batch["doc_id"][chunk],
                    encode(batch["text"][chunk]),
                    capacity,
                    end_id,
                )
                # Otherwise Arrow's memory pool retains freed buffers of every size it has allocated.
                pa.default_memory_pool().release_unused()

    texts_df = docs.select(col("doc_id").cast("bigint"), or_empty("text").alias("text"))
    return texts_df.mapInArrow(tokenize, PIECES_SCHEMA)
