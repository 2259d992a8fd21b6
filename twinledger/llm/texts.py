"""Batch texts into CPU-cache-sized chunks for NumPy and split them into words."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from twinledger.functions.columns import ColumnOrName, as_column
from twinledger.llm.arrays import lengths_to_offsets, hash_spans
from twinledger.llm.frames import limit_arrow_batch_size

_MAX_CHUNK_TEXTS = 4096
_CHUNK_BYTES = 2**17
_NUM_CODE_POINTS = 0x110000


def iter_text_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Yield chunks of whole UTF-8 texts in order, treating null as empty. Yields at least once."""
    chunk, chunk_bytes = [], 0
    for text in texts.cast(pa.large_binary()):
        if chunk_bytes >= _CHUNK_BYTES or len(chunk) == _MAX_CHUNK_TEXTS:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(text.as_py() or b"")
        chunk_bytes += len(chunk[-1])
    yield chunk


def map_text_chunks(
    text: ColumnOrName, func: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a text column one chunk at a time, using an Arrow UDF."""

    @arrow_udf(result_type)
    def process_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    limit_arrow_batch_size(SparkSession.active())
    return process_chunks(as_column(text).cast("string"))


class WordSpans:
    """Byte offsets of the words in a batch of texts, split on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans the words
    ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: list[bytes]) -> None:
        self.data = b" ".join([b"", *texts, b""])
        byte_values = np.frombuffer(self.data, dtype=np.uint8)
        is_whitespace = (byte_values == 0x20) | (
            (byte_values >= 0x09) & (byte_values <= 0x0D)
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return map_text_chunks(
        text, lambda texts: pa.array(np.diff(WordSpans(texts).bounds)), "bigint"
    )


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return flat code points and text offsets."""
    encoded = "".join(f" {text} " for text in texts).encode("utf-32-le")
    return np.frombuffer(encoded, dtype="<u4"), lengths_to_offsets(
        [len(text) + 2 for text in texts]
    )


def all_characters() -> np.ndarray:
    """Return all Unicode characters indexed by code point, for building lookup tables."""
    return np.arange(_NUM_CODE_POINTS, dtype=np.uint32).view("U1")
