"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from keepset.llm.corpus import select_id_and_text
from keepset.llm.words import (
    expand_ranges,
    counts_to_offsets,
    slice_to_arrow_array,
    get_text_buffer,
    slice_batches_by_text_size,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_CACHED_IDS = 4_000_000
_CHUNKS_PER_CALL = 2048


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_SPACE_MASK = _build_byte_mask(string.whitespace.encode())
# The leading UTF-8 byte of every Unicode whitespace character.
_MAYBE_SPACE_MASK = _SPACE_MASK | _build_byte_mask(b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3")
_LETTER_MASK = _build_byte_mask(string.ascii_letters.encode())
_PUNCTUATION_MASK = _build_byte_mask(string.punctuation.encode())


def tokenize_pieces(
    documents: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize into one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its tokens followed by ``end_id``. Only documents longer than
    ``capacity`` are split; the first piece may be shorter and the rest are full. ``ids`` holds
    little-endian uint32 values. Special-token strings are encoded as ordinary text.
    ``tokenizer_path`` is a ``tokenizers`` file on the driver, by default under ``TOKENIZER_DIR``.

    Every row is treated as a document, even if its ``doc_id`` is null or duplicated. A null or
    empty text yields only ``end_id``. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    path = tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(path).read_text("utf-8")
    )
    encoder_cls = (
        _ChunkEncoder
        if _uses_gpt2_pretokenizer(json.loads(tokenizer_json.value))
        else _Encoder
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder_cls(tokenizer_json.value).encode
        for batch in slice_batches_by_text_size(batches):
            ids, offsets = encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            yield _split_into_pieces(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return select_id_and_text(documents).mapInArrow(tokenize_batches, schema)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    row_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[row_indices]
        - (piece_counts[row_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    columns = {
        "doc_id": doc_ids.take(row_indices),
        "piece": piece_indices.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
        "ids": slice_to_arrow_array(
            ids.astype("<u4", copy=False), 4 * counts_to_offsets(lengths), pa.binary()
        ),
    }
    return pa.record_batch(columns)


def _uses_gpt2_pretokenizer(config: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE with GPT-2 pre-tokenization."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and not any(model.get(name) for name in unsupported_options)
        and all(token["special"] for token in config.get("added_tokens", []))
    )


class _Encoder:
    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        ids = [self._ids(text or "") for text in texts.to_pylist()]
        return np.concatenate(ids), counts_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _ids(self, text: str | list[str]) -> np.ndarray:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return np.array(self.tokenizer.encode(text, **options).ids, np.uint32)


class _ChunkEncoder(_Encoder):
    """Splits texts at boundaries no token can span and caches the ids of each distinct chunk."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def _forget(self) -> None:
        self.chunks = pa.array([], pa.string())
        self.ids, self.offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.ids) > _MAX_CACHED_IDS:
            self._forget()
        data, text_offsets = get_text_buffer(texts)
        split_offsets = _find_safe_split_offsets(
            np.frombuffer(data, np.uint8), text_offsets
        )
        dict_encoded = slice_to_arrow_array(data, split_offsets).dictionary_encode()
        cache_indices = self._numbers(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        starts = self.offsets[cache_indices]
        counts = self.offsets[cache_indices + 1] - starts
        ids = self.ids[expand_ranges(starts, counts)]
        return ids, counts_to_offsets(counts)[split_offsets.searchsorted(text_offsets)]

    def _numbers(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each chunk, encoding and caching any misses.

        The hash table is built from these few chunks rather than from the whole cache.
        """
        positions = pc.index_in(self.chunks, distinct_chunks)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.chunks) + np.arange(len(misses))
        self._learn(distinct_chunks.take(misses))
        return cache_indices

    def _learn(self, chunks: pa.Array) -> None:
        """Encode and cache new chunks in bulk, using token byte lengths to find where each ends."""
        batch_starts = range(0, len(chunks), _CHUNKS_PER_CALL)
        id_batches = [
            self._ids(_merge_chunks(chunks[start : start + _CHUNKS_PER_CALL]))
            for start in batch_starts
        ]
        n_cached, self.ids = len(self.ids), np.concatenate([self.ids, *id_batches])
        token_ends = np.cumsum(self.token_bytes[self.ids[n_cached:]])
        chunk_ends = token_ends.searchsorted(
            np.cumsum(pc.binary_length(chunks).to_numpy()), "right"
        )
        self.offsets = np.concatenate([self.offsets, n_cached + chunk_ends])
        self.chunks = pa.concat_arrays([self.chunks, chunks])


def _merge_chunks(chunks: pa.Array) -> list[str]:
    """Concatenate chunks into fewer, longer strings that produce the same tokens.

    The pre-tokenizer already splits at a space before a word, so those boundaries can be dropped.
    """
    data, offsets = get_text_buffer(chunks)
    byte_values = np.frombuffer(data + b" ", np.uint8)
    starts = offsets[1:-1]
    is_implicit_split = (byte_values[starts] == ord(" ")) & ~_MAYBE_SPACE_MASK[
        byte_values[starts + 1]
    ]
    split_offsets = starts[~is_implicit_split | (offsets[2:] - starts < 2)]
    return slice_to_arrow_array(
        data, np.concatenate([[0], split_offsets, [len(data)]])
    ).to_pylist()


def _find_safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the GPT-2 pre-tokenizer splits regardless of the wider context."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_last_space = _SPACE_MASK[prev_bytes] & ~_MAYBE_SPACE_MASK[next_bytes]
    is_last_space[text_offsets[(text_offsets > 0) & (text_offsets < len(data))] - 1] = (
        False
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (_LETTER_MASK[prev_bytes] & _PUNCTUATION_MASK[next_bytes]) | (
        is_last_space & (prev_bytes != ord(" "))
    )
    is_split[:-2] |= is_last_space
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
