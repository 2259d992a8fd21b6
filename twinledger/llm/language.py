"""Language identification using a nearest-centroid classifier.

Each text is encoded as an L2-normalized vector of hashed character n-grams with sublinear TF-IDF
weights. Spherical k-means fits several centroids per language, so that dissimilar writing styles
can be modelled separately. A text is assigned the language of the centroid with the highest cosine
similarity. It is rejected as an outlier if it scores lower than nearly all of that language's
training texts of similar length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from twinledger.functions.columns import ColumnOrName
from twinledger.llm.arrays import from_list_array, count_values
from twinledger.llm.frames import map_large_rows
from twinledger.llm.texts import (
    all_characters,
    to_code_points,
    map_text_chunks,
    iter_text_chunks,
)

UNDETERMINED = "und"
# Limits the size of the model, which is sent to every task.
MAX_LANGUAGES = 500

_LONGEST_NGRAM = 4
_BUCKET_BITS = 15
_BUCKETS = 2**_BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CLUSTERING_STEPS = 8
_PREDICTION_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


class SparseVector(NamedTuple):
    """The bucket indices and values of a vector's non-zero entries."""

    buckets: np.ndarray
    values: np.ndarray


class NgramCounter:
    """Counts character n-grams in lowercased text, collapsing runs of non-letters to one space."""

    def counts(self, texts: list[bytes]) -> list[SparseVector]:
        """Return a count vector per text in a chunk; texts without letters get an empty vector."""
        code_points, offsets = to_code_points(
            [text.decode(errors="replace").lower() for text in texts]
        )
        is_letter = self._is_letter[code_points]
        keep_mask = is_letter.copy()
        keep_mask[1:] |= is_letter[:-1]
        keep_mask[offsets[:-1]] = True
        base_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _BUCKET_BITS
        text_keys = np.repeat(base_keys[:-1], np.diff(offsets))[keep_mask]
        is_letter = is_letter[keep_mask]
        symbols = np.maximum(code_points[keep_mask] * is_letter, ord(" "))

        hashes = symbols * _HASH_MULTIPLIER
        keys = [(text_keys | hashes >> (32 - _BUCKET_BITS))[is_letter]]
        for shift in range(1, _LONGEST_NGRAM):
            hashes = ((hashes ^ hashes >> 15)[:-1] + symbols[shift:]) * _HASH_MULTIPLIER
            in_same_text = text_keys[shift:] == text_keys[:-shift]
            keys.append(
                (text_keys[shift:] | hashes >> (32 - _BUCKET_BITS))[in_same_text]
            )
        keys, counts = count_values(np.concatenate(keys))
        buckets = (keys & (_BUCKETS - 1)).astype(np.uint16)
        spans = pairwise(np.searchsorted(keys, base_keys))
        return [
            SparseVector(buckets[start:stop], counts[start:stop])
            for start, stop in spans
        ]

    def vectors(self, texts: list[bytes], idf: np.ndarray) -> Iterator[SparseVector]:
        """Yield a TF-IDF vector per text in a chunk, L2-normalized unless it is empty."""
        for buckets, counts in self.counts(texts):
            weights = (1 + np.log(counts.astype(np.float32))) * idf.take(buckets)
            yield SparseVector(buckets, weights / (np.sqrt(weights @ weights) or 1))

    @cached_property
    def _is_letter(self) -> np.ndarray:
        return np.strings.isalpha(all_characters())


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier, with one matrix column and one language label per centroid.

    ``least_cosines[centroid, n]`` is the cosine similarity below which a text is rejected, where
    ``n`` is the bit length of the text's non-zero bucket count.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosines: np.ndarray

    def identify(self, text: ColumnOrName) -> Column:
        """Predict the language of ``text`` as a ``struct<lang, score, rejected>`` column.

        The score is the cosine similarity to the nearest centroid, from 0 to 1. Ties go to the
        first language in code point order. Rejected texts still report the nearest language. Texts
        that are null or have no letters are rejected with language ``und`` and score 0, as are all
        texts if the model has no languages.
        """
        counter = NgramCounter()

        def predict(texts: list[bytes]) -> pa.Array:
            return pa.array(
                map(self._nearest, counter.vectors(texts, self.idf)), _PREDICTION_TYPE
            )

        return map_text_chunks(
            text, predict, "struct<lang: string, score: double, rejected: boolean>"
        )

    def _nearest(self, vector: SparseVector) -> tuple[str, float, bool]:
        if not (len(vector.buckets) and self.languages):
            return UNDETERMINED, 0.0, True
        similarities = _cosine_similarities(vector, self.centroids)
        best_idx = similarities.argmax()
        rejected = (
            similarities[best_idx]
            < self.least_cosines[best_idx, len(vector.buckets).bit_length()]
        )
        return (
            self.languages[best_idx],
            min(float(similarities[best_idx]), 1.0),
            bool(rejected),
        )


def fit_language_model(
    docs: DataFrame,
    *,
    centroids: int = 4,
    sample_per_language: int = 1000,
    rejected_share: float = 0.01,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows where either is null.

    Document frequencies are computed over all remaining rows. Each language's ``centroids`` and
    rejection thresholds are fitted on a deterministic sample of at most ``sample_per_language``
    full texts. The thresholds reject about ``rejected_share`` of that language's texts. Rows are
    not deduplicated, other columns are ignored, and empty input produces a model with no languages.
    """
    labelled_df = docs.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    doc_counts = dict(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different values")
    idf = _compute_idf(labelled_df, sum(doc_counts.values()))

    fit_group = partial(_fit_centroids, idf, centroids, rejected_share)
    schema = (
        "lang string, number bigint, centroid array<float>, least_cosines array<double>"
    )
    centroid_table = (
        _sample_by_language(labelled_df, doc_counts, sample_per_language)
        .groupBy("lang")
        .applyInArrow(lambda group: fit_group(group), schema)
        .toArrow()
        .sort_by([("lang", "ascending"), ("number", "ascending")])
    )
    return LanguageModel(
        idf,
        np.ascontiguousarray(
            from_list_array(centroid_table["centroid"])[0].reshape(-1, _BUCKETS).T
        ),
        centroid_table["lang"].to_pylist(),
        from_list_array(centroid_table["least_cosines"])[0].reshape(
            -1, _BUCKET_BITS + 2
        ),
    )


def _compute_idf(docs: DataFrame, count: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = NgramCounter()
        doc_freqs = np.zeros(_BUCKETS, dtype=np.int64)
        for batch in batches:
            for texts in iter_text_chunks(batch["text"]):
                for buckets, _ in counter.counts(texts):
                    doc_freqs[buckets] += 1
        nonzero_buckets = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "holders": doc_freqs[nonzero_buckets]}
        )

    partial_counts_df = map_large_rows(
        docs.select("text"), count_doc_freqs, "bucket bigint, holders bigint"
    )
    totals = (
        partial_counts_df.groupBy("bucket")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(_BUCKETS)
    doc_freqs[totals["bucket"].to_numpy()] = totals["holders"].to_numpy()
    return (1 + np.log((1 + count) / (1 + doc_freqs))).astype(np.float32)


def _sample_by_language(
    docs: DataFrame, doc_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` rows per language, taking those with the lowest hash values.

    Rows are pre-filtered so that only about twice that many are shuffled.
    """
    languages = lit(list(doc_counts)).cast("array<string>")
    fractions = lit([2 * limit / num_docs for num_docs in doc_counts.values()]).cast(
        "array<double>"
    )
    uniform_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 11) / 2**53
    return (
        docs.select("lang", "text", uniform_hash.alias("draw"))
        .where(col("draw") < map_from_arrays(languages, fractions)[col("lang")])
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(col("place") <= limit)
    )


def _fit_centroids(
    idf: np.ndarray, count: int, rejected_share: float, sample: pa.Table
) -> pa.Table:
    counter = NgramCounter()
    chunks = iter_text_chunks(sample.sort_by("place")["text"])
    vectors = [vector for texts in chunks for vector in counter.vectors(texts, idf)]
    vectors = [vector for vector in vectors if len(vector.buckets)]
    clusters = [[vector] for vector in vectors[:count]]
    for _ in range(_CLUSTERING_STEPS if vectors else 0):
        centroid_matrix = np.stack(
            [_compute_centroid(members) for members in clusters], axis=1
        )
        labels = [
            _cosine_similarities(vector, centroid_matrix).argmax() for vector in vectors
        ]
        clusters = [
            [vector for vector, label in zip(vectors, labels) if label == cluster_id]
            for cluster_id in sorted(set(labels))
        ]
    centroids = [_compute_centroid(members) for members in clusters]
    thresholds = (
        _compute_rejection_thresholds(vectors, centroids, rejected_share)
        if centroids
        else None
    )
    return pa.table(
        {
            "lang": pa.repeat(sample["lang"][0], len(centroids)),
            "number": np.arange(len(centroids)),
            "centroid": pa.array(centroids, pa.list_(pa.float32())),
            "least_cosines": pa.array(
                [thresholds] * len(centroids), pa.list_(pa.float64())
            ),
        }
    )


def _compute_centroid(members: list[SparseVector]) -> np.ndarray:
    vector_sum = np.zeros(_BUCKETS, dtype=np.float32)
    for buckets, values in members:
        vector_sum[buckets] += values
    return vector_sum / np.linalg.norm(vector_sum)


def _compute_rejection_thresholds(
    vectors: list[SparseVector], centroids: list[np.ndarray], quantile: float
) -> np.ndarray:
    """Return the given quantile of nearest-centroid cosine similarity for each length bin.

    Short texts score lower. Similarity grows roughly with the square root of a text's non-zero
    bucket count, so scores of longer training texts are rescaled to estimate those of shorter ones.
    """
    centroid_matrix = np.stack(centroids, axis=1)
    similarities = np.array(
        [_cosine_similarities(vector, centroid_matrix).max() for vector in vectors]
    )
    lengths = np.array([len(vector.buckets) for vector in vectors])
    bin_starts = 2.0 ** np.arange(-1, _BUCKET_BITS + 1)
    expected = similarities * np.sqrt(np.minimum(bin_starts[:, None] / lengths, 1))
    is_long_enough = 4 * lengths >= np.minimum(bin_starts, lengths.max())[:, None]
    return np.nanquantile(
        np.where(is_long_enough, expected, np.nan), quantile, axis=1, method="lower"
    )


def _cosine_similarities(vector: SparseVector, centroids: np.ndarray) -> np.ndarray:
    return vector.values @ centroids.take(vector.buckets, axis=0)
