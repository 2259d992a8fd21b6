"""Text quality classifier: a small neural network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from twinledger.functions.columns import ColumnOrName
from twinledger.llm.arrays import from_list_array, to_list_array
from twinledger.llm.network import Network, fit_network
from twinledger.llm.random_indexing import POOLED_SIZE, WordVectors, learn_word_vectors
from twinledger.llm.texts import map_text_chunks

MIN_SCORE = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a network over the pooled features; ``network`` is None without labels."""

    vectors: WordVectors
    network: Network | None

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is high quality, based only on its words.

        Null, empty and blank texts get the same score. If the model had no labelled examples,
        there is no evidence for rejecting any text, so every text scores 1.
        """
        if self.network is None:
            return lit(1.0)

        def predict_probabilities(texts: list[bytes]) -> pa.Array:
            return pa.array(self.network.probabilities(self.vectors.pool(texts)))

        return map_text_chunks(text, predict_probabilities, "double")


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 20_000
) -> QualityModel:
    """Fit word vectors on all ``docs``, and the network on ``labels.quality`` joined on ``doc_id``.

    The network is trained on a deterministic, uniform sample of at most ``max_examples`` labelled
    texts. Null labels and labels for unknown ids are ignored. Multiple labels for one id are
    resolved by majority vote, with ties counted as good. Duplicate ids yield a single example, and
    other columns are ignored.
    """
    vectors = learn_word_vectors(docs)
    sampled_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((avg(col("quality").cast("int")) >= 0.5).alias("good"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )

    def pool_vectors(texts: list[bytes]) -> pa.Array:
        return to_list_array(
            vectors.pool(texts).ravel(), np.arange(len(texts) + 1) * POOLED_SIZE
        )

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "good",
            map_text_chunks("text", pool_vectors, "array<float>").alias("pool"),
        )
        .groupBy("doc_id", "good")
        .agg(F.min("pool").alias("pool"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not examples.num_rows:
        return QualityModel(vectors, None)
    features = from_list_array(examples["pool"])[0].reshape(-1, POOLED_SIZE)
    return QualityModel(vectors, fit_network(features, examples["good"].to_numpy()))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` whose text scores at least ``min_score``, unchanged."""
    return docs.where(model.score("text") >= min_score)
