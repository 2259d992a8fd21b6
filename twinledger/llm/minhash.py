"""Shingling, MinHash signatures and an inverted-index similarity join over a bounded block."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np

from twinledger.llm.arrays import (
    GOLDEN_GAMMA,
    hash_windows,
    ranges,
    mix64,
    count_values,
)
from twinledger.llm.texts import WordSpans

_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash settings for near-duplicate detection.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text's shingle set holds
    the 64-bit hashes of its distinct n-grams of ``shingle_words`` words; a shorter text forms a
    single shingle. Two sets match if their Jaccard similarity is at least ``min_percent`` percent.

    Each signature has ``coordinates`` values. The false negative probability is at most
    ``miss_chance`` for a pair exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 64
    miss_chance: float = 1e-7

    @cached_property
    def min_collisions(self) -> int:
        """The minimum number of signature collisions required for two sets to be compared."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        threshold = sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))
        if not threshold:
            raise ValueError(
                "these coordinates are too few for this similarity and miss chance"
            )
        return threshold

    def shingle_sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        words = WordSpans([text.lower() for text in texts])
        hashes = words.hashes()
        shingles = hash_windows(hashes, self.shingle_words)
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start >= self.shingle_words:
                yield count_values(shingles[start : stop - self.shingle_words + 1])[0]
            else:
                yield hash_windows(hashes[start:stop], max(stop - start, 1))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a non-empty set: its minimum under each permutation."""
        starts = range(0, len(shingles), _SHINGLES_PER_STEP)
        permuted_chunks = (
            self._multipliers * shingles[i : i + _SHINGLES_PER_STEP] for i in starts
        )
        return np.minimum.reduce([chunk.min(axis=1) for chunk in permuted_chunks])

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = np.arange(1, self.coordinates + 1, dtype=np.uint64) * GOLDEN_GAMMA
        return (mix64(seeds) | 1)[:, None]


class BlockJoin:
    """Probes a block's inverted index and merges the cluster labels of matching shingle sets.

    Set ``i`` is ``shingles[offsets[i]:offsets[i + 1]]``. Sets from ``first_indexed`` onwards are
    indexed by each (coordinate, value) pair of their signature. Sets that already share a label are
    never compared, so a cluster of mutual duplicates costs one comparison per member.
    """

    def __init__(
        self,
        config: SimilarityConfig,
        shingles: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        first_indexed: int,
    ) -> None:
        self.labels = labels.copy()
        self._similarity = config
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        signatures = np.stack(
            [config.signature(shingles[a:b]) for a, b in pairwise(offsets)]
        )
        self._pairs = mix64(signatures) + np.arange(config.coordinates, dtype=np.uint64)

        index_keys = self._pairs[first_indexed:].ravel()
        order = np.argsort(index_keys)
        self._posted_pairs = index_keys[order]
        self._posted_sets = first_indexed + order // config.coordinates

        _, self._shingles, doc_freqs = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        self._shareable = np.add.reduceat(
            doc_freqs[self._shingles] > 1, self._starts, dtype=np.int64
        )
        self._marks = np.zeros(len(doc_freqs), dtype=bool)

    def probe(self, idx: int, prefix: np.ndarray) -> None:
        """Merge the cluster of set ``idx`` with those of matching indexed sets that follow it.

        ``prefix`` holds the rarest coordinates of the set's signature.
        """
        candidates = self._matches(idx, prefix)
        batch_size = 1
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            duplicates = batch[
                self._reaches_limit(idx, batch, self._overlaps(idx, batch))
            ]
            if len(duplicates):
                labels_to_merge = np.append(self.labels[duplicates], self.labels[idx])
                self.labels[np.isin(self.labels, labels_to_merge)] = (
                    labels_to_merge.min()
                )
                candidates = candidates[self.labels[candidates] != self.labels[idx]]
            batch_size *= 16

    def _matches(self, idx: int, prefix: np.ndarray) -> np.ndarray:
        """Return the candidate sets that reach ``min_collisions``, by descending collision count.

        Only the short posting lists of the prefix are scanned. The long ones are skipped, and their
        collisions are counted by comparing signatures for the candidates already found.
        """
        prefix_keys = self._pairs[idx, prefix]
        starts = np.searchsorted(self._posted_pairs, prefix_keys, side="left")
        stops = np.searchsorted(self._posted_pairs, prefix_keys, side="right")
        prefix_counts = np.bincount(self._posted_sets[ranges(starts, stops - starts)])
        candidates = np.flatnonzero(prefix_counts[idx + 1 :]) + idx + 1
        candidates = candidates[self.labels[candidates] != self.labels[idx]]
        max_overlaps = np.minimum(self._shareable[idx], self._shareable[candidates])
        candidates = candidates[self._reaches_limit(idx, candidates, max_overlaps)]

        suffix_matches = self._pairs[candidates] == self._pairs[idx]
        suffix_matches[:, prefix] = False
        collisions = prefix_counts[candidates] + suffix_matches.sum(axis=1)
        meets_threshold = collisions >= self._similarity.min_collisions
        return candidates[meets_threshold][
            np.argsort(-collisions[meets_threshold], kind="stable")
        ]

    def _overlaps(self, idx: int, candidates: np.ndarray) -> np.ndarray:
        probe_shingles = self._shingles[
            self._starts[idx] : self._starts[idx] + self._sizes[idx]
        ]
        sizes = self._sizes[candidates]
        self._marks[probe_shingles] = True
        is_shared = self._marks[self._shingles[ranges(self._starts[candidates], sizes)]]
        self._marks[probe_shingles] = False
        return np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)

    def _reaches_limit(
        self, idx: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        union_sizes = self._sizes[idx] + self._sizes[candidates] - overlaps
        return 100 * overlaps >= self._similarity.min_percent * union_sizes
