"""NumPy building blocks for work inside tasks. Unsigned 64-bit arithmetic wraps around."""

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit values in which every bit affects all others."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, dtype=np.int64)
    bounds[1:] = np.cumsum(lengths, dtype=np.int64)
    return bounds


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + length)``, one range after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, ascending, and how often each occurs."""
    ordered = np.sort(values)
    is_edge = np.ones(len(ordered) + 1, dtype=bool)
    is_edge[1:-1] = ordered[1:] != ordered[:-1]
    edges = is_edge.nonzero()[0]
    return ordered[edges[:-1]], edges[1:] - edges[:-1]


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of ``data``, which is read eight bytes at a time."""
    at_byte = np.ndarray(
        len(data) + 1, dtype="<u8", buffer=data + bytes(8), strides=(1,)
    )
    lengths = ends - starts
    hashes = mix64(at_byte[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long = np.flatnonzero(lengths > 8)
    if len(long):
        pieces = (lengths[long] - 1) >> 3
        owner = np.repeat(long, pieces)
        offsets = 8 * ranges(np.ones_like(pieces), pieces)
        tails = at_byte[starts[owner] + offsets]
        tails &= _LOW_BYTE_MASKS[np.minimum(lengths[owner] - offsets, 8)]
        tails += offsets.view(np.uint64) * GOLDEN_GAMMA
        hashes[long] += np.add.reduceat(mix64(tails), lengths_to_offsets(pieces)[:-1])
    return hashes + lengths.view(np.uint64)


def hash_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """An order-sensitive hash of every run of ``width`` consecutive 64-bit hashes."""
    count = max(len(symbols) - width + 1, 0)
    hashes = symbols[:count].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += symbols[offset : offset + count]
    return mix64(hashes)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The values of an Arrow column of lists without nulls, and the bounds of each list."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """The Arrow column whose lists hold ``values`` between consecutive bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
