"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from creditloom.llm.words import (
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    split_text_batches,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "start long, length long, doc_tokens long, ids binary"
_BATCH_BYTES = 2 * 2**20
_MAX_CACHED_IDS = 8_000_000
_WORDS_PER_CALL = 2_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the ids into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text produces one piece containing only the EOS id.
    Input rows are not deduplicated. Executors do not need access to ``tokenizer_file``.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        for batch in split_text_batches(batches, _BATCH_BYTES):
            ids, counts = broadcast.value["encoder"].encode(batch.column("text"))
            yield _split_into_pieces(
                batch.column("doc_id"),
                np.insert(ids, np.cumsum(counts), eos_id),
                counts + 1,
                max_tokens,
            )

    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return docs.select("doc_id", "text").mapInArrow(tokenize, schema)


class CachingEncoder:
    """Tokenizer wrapper that caches each word's token ids by 64-bit hash if the tokenizer ignores whitespace."""

    def __init__(self, definition: str, max_known_ids: int = _MAX_CACHED_IDS) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " It's one,\t2  three.\n\nFour \r\n"
        self._by_word = self._ids(probe) == [
            *chain.from_iterable(map(self._ids, probe.split()))
        ]
        self._max_known_ids = max_known_ids
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the token count of each text."""
        if not self._by_word:
            encoded = [
                np.array(self._ids(text.as_py() or ""), TOKEN_ID_DTYPE)
                for text in texts
            ]
            return np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        words, word_counts = split_words(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._learn(dict_encoded.dictionary)
        word_indices = dict_encoded.indices.to_numpy()
        starts = self._offsets[cache_indices][word_indices]
        lengths = self._offsets[cache_indices + 1][word_indices] - starts
        return self._known_ids[concat_ranges(starts, lengths)], np.diff(
            lengths_to_offsets(lengths)[lengths_to_offsets(word_counts)]
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        """Reset the cache. ``_hashes`` is kept sorted, and ``_entries`` maps each hash to its insertion-order index."""
        self._hashes, self._entries = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._known_ids, self._offsets = np.empty(0, TOKEN_ID_DTYPE), np.zeros(
            1, np.int64
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of ``words``, which must be distinct, tokenizing and caching any misses."""
        if len(self._known_ids) > self._max_known_ids:
            self._forget()
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        hashes = hashes[order]
        num_cached = len(self._hashes)
        insertion_points = np.searchsorted(self._hashes, hashes)
        is_new = (
            self._hashes.take(insertion_points, mode="clip") != hashes
            if num_cached
            else np.ones(len(words), bool)
        )
        self._append(words.take(order[is_new]))
        self._hashes = np.insert(self._hashes, insertion_points[is_new], hashes[is_new])
        self._entries = np.insert(
            self._entries,
            insertion_points[is_new],
            np.arange(num_cached, len(self._hashes)),
        )
        cache_indices = np.empty(len(words), np.int64)
        cache_indices[order] = self._entries[
            insertion_points + np.cumsum(is_new) - is_new
        ]
        return cache_indices

    def _append(self, words: pa.Array) -> None:
        ids, offsets = [self._known_ids], [self._offsets]
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = (
                words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(word_batch)
            )
            ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
            offsets.append(offsets[-1][-1] + np.cumsum(lengths))
        self._known_ids, self._offsets = np.concatenate(ids), np.concatenate(offsets)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // max_tokens)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * max_tokens
    lengths = np.minimum(token_counts[doc_indices] - starts, max_tokens)
    pieces = [piece.tobytes() for piece in np.split(token_ids, np.cumsum(lengths[:-1]))]
    columns = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        token_counts[doc_indices],
        pa.array(pieces, pa.binary()),
    ]
    return pa.record_batch(
        columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
    )
