"""Train word vectors with random indexing and pool them into one feature vector per text.

Every word has a fixed sparse *index vector*, with a +1 and a -1 at positions derived from its hash.
Its *context vector* is the sum of the index vectors of its neighbours across the corpus. Words are
hashed into a fixed number of rows, so the table does not grow with the vocabulary. A word's
*shape*, such as "capitalised, long, ends in a comma", gets a context vector in the same way, which
generalises to out-of-vocabulary words. Case and punctuation are preserved.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from twinledger.llm.arrays import from_list_array, mix64, count_values, to_list_array
from twinledger.llm.frames import map_large_rows
from twinledger.llm.texts import WordSpans, iter_text_chunks

DIMENSIONS = 64
# The mean word and shape vectors, plus five features measuring how similar a text's words are.
POOLED_SIZE = 2 * DIMENSIONS + 5

_WORD_ROWS = 2**14
_SHAPE_ROWS = 2**12
_CELLS = (_WORD_ROWS + _SHAPE_ROWS) * DIMENSIONS
# Per-task tables are split into this many stripes, which are aggregated in parallel.
_STRIPES = 320
_STRIPE_SCHEMA = "stripe bigint, sums array<bigint>"

# Word shapes keep punctuation as is and map every other byte to its character class.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
for _first, _last in (b"09", b"AZ", b"az", b"\x80\xff"):
    _BYTE_CLASSES[_first : _last + 1] = _first


@dataclass(frozen=True)
class WordVectors:
    """L2-normalised context vectors (zero if unseen), with word rows followed by shape rows."""

    table: np.ndarray

    def pool(self, texts: list[bytes]) -> np.ndarray:
        """Pool all words of each text into ``POOLED_SIZE`` features; zeros if it has no words."""
        words = WordSpans(texts)
        hashes = words.hashes()
        word_rows = _word_rows(hashes)
        shape_rows = _shape_rows(_hash_word_shapes(words))
        pooled = np.zeros((len(texts), POOLED_SIZE), dtype=np.float32)
        for row, (start, stop) in zip(pooled, pairwise(words.bounds.tolist())):
            num_words = stop - start
            if not num_words:
                continue
            mean_word, num_distinct = self._mean(word_rows[start:stop])
            mean_shape, _ = self._mean(shape_rows[start:stop])
            num_repeats = np.count_nonzero(
                hashes[start + 1 : stop] == hashes[start : stop - 1]
            )
            row[:DIMENSIONS], row[DIMENSIONS : 2 * DIMENSIONS] = mean_word, mean_shape
            row[2 * DIMENSIONS :] = (
                mean_word @ mean_word,
                mean_shape @ mean_shape,
                num_distinct / num_words,
                num_repeats / num_words,
                num_words**-0.5,
            )
        return pooled

    def _mean(self, row_indices: np.ndarray) -> tuple[np.ndarray, int]:
        unique_indices, counts = count_values(row_indices)
        vector_sum = counts.astype(np.float32) @ self.table.take(unique_indices, axis=0)
        return vector_sum / len(row_indices), len(unique_indices)


def learn_word_vectors(docs: DataFrame) -> WordVectors:
    """Learn context vectors from all words in ``text``, using exact integer sums."""
    partial_sums = map_large_rows(docs.select("text"), _sum_contexts, _STRIPE_SCHEMA)
    stripes = (
        partial_sums.groupBy("stripe")
        .applyInArrow(_merge_partial_sums, _STRIPE_SCHEMA)
        .toArrow()
    )
    table = np.zeros((_STRIPES, _CELLS // _STRIPES), dtype=np.float32)
    table[stripes["stripe"].to_numpy()] = from_list_array(stripes["sums"])[0].reshape(
        -1, table.shape[1]
    )
    table = table.reshape(-1, DIMENSIONS)
    return WordVectors(
        table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    )


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(_CELLS, dtype=np.int64)
    for batch in batches:
        for texts in iter_text_chunks(batch["text"]):
            words = WordSpans(texts)
            is_text_start = np.zeros(len(words.starts) + 1, dtype=bool)
            is_text_start[words.bounds] = True
            adjacent = (~is_text_start[1:-1]).astype(np.int64)
            for hashes, hash_to_rows in (
                (words.hashes(), _word_rows),
                (_hash_word_shapes(words), _shape_rows),
            ):
                row_offsets = hash_to_rows(hashes).astype(np.int64) * DIMENSIONS
                for shift, increments in ((32, adjacent), (48, -adjacent)):
                    dim_indices = (hashes >> shift).view(np.int64) & (DIMENSIONS - 1)
                    np.add.at(sums, row_offsets[1:] + dim_indices[:-1], increments)
                    np.add.at(sums, row_offsets[:-1] + dim_indices[1:], increments)
    stripes = to_list_array(sums, np.linspace(0, _CELLS, _STRIPES + 1, dtype=np.int64))
    yield pa.record_batch({"stripe": np.arange(_STRIPES), "sums": stripes})


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(_CELLS // _STRIPES, dtype=np.int64)
    for batch in batches:
        sums += from_list_array(batch["sums"])[0].reshape(-1, len(sums)).sum(axis=0)
    yield pa.record_batch({"stripe": batch["stripe"][:1], "sums": [sums]})


def _hash_word_shapes(words: WordSpans) -> np.ndarray:
    """Hash each word's bucketed length and the classes of its first two and last two bytes."""
    byte_values = np.frombuffer(words.data, dtype=np.uint8)
    shapes = np.minimum((words.ends - words.starts) >> 1, 8).view(np.uint64)
    first, last = words.starts, words.ends - 1
    for positions in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shapes = shapes << 8 | _BYTE_CLASSES.take(byte_values[positions])
    return mix64(shapes)


def _word_rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (_WORD_ROWS - 1)).astype(np.int32)


def _shape_rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (_SHAPE_ROWS - 1)).astype(np.int32) + _WORD_ROWS
