"""Logistic regression on categorical features, with per-iteration cost independent of row count."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, to_json

from twinledger.functions.columns import ColumnOrName, as_column, total
from twinledger.runtime import materialize
from twinledger.sources.tables import literal_table, write_table

# Feature hashing bounds the model size at any cardinality, and unseen categories have no effect.
_NUM_HASH_FEATURES = 2**15
# Inverse variance of the normal prior on each coefficient; shrinks rare categories toward zero.
_PRIOR_PRECISION = 1.0
_MAX_ITERATIONS = 60
_CONVERGENCE_TOLERANCE = 1e-5

Features = Mapping[str, Column]


def category(*columns: ColumnOrName) -> Column:
    """Combine columns into one categorical feature, treating null as a distinct value."""
    return to_json(array(*(as_column(column).cast("string") for column in columns)))


@dataclass(frozen=True)
class Classifier:
    """A fitted model. ``regression`` is None unless the training data contained both classes."""

    examples: int
    positives: int
    regression: LogisticRegressionModel | None

    @classmethod
    def fit(cls, df: DataFrame, features: Features, label_col: str) -> "Classifier":
        """Train on the distinct combinations of features and label, weighted by row count."""
        feature_cols = [value.alias(name) for name, value in features.items()]
        counts_df = df.groupBy(
            *feature_cols, col(label_col).cast("double").alias("label")
        ).count()
        counts_df = materialize(counts_df.sortWithinPartitions(*counts_df.columns))
        num_examples, num_positives = counts_df.agg(
            total("count"), total("count", col("label") == 1)
        ).first()
        if not 0 < num_positives < num_examples:
            return cls(num_examples, num_positives, None)
        regression = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_PRECISION / num_examples,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE,
        )
        return cls(
            num_examples,
            num_positives,
            regression.fit(_hash_features(counts_df, features)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a model written by ``save``."""
        num_examples, num_positives = spark.read.parquet(f"{path}/training").first()
        if not 0 < num_positives < num_examples:
            return cls(num_examples, num_positives, None)
        return cls(
            num_examples,
            num_positives,
            LogisticRegressionModel.load(f"{path}/regression"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting any existing one."""
        if self.regression is not None:
            self.regression.write().overwrite().save(f"{path}/regression")
        counts = [(self.examples, self.positives)]
        training_stats_df = literal_table(
            spark, "examples bigint, positives bigint", counts
        )
        write_table(training_stats_df, f"{path}/training")

    def score(
        self, df: DataFrame, features: Features, output_col: str, fallback: float
    ) -> DataFrame:
        """Add ``output_col``: the positive-class probability, or ``fallback`` if no regression."""
        if self.regression is None:
            return df.withColumn(output_col, lit(fallback))
        scored_df = self.regression.transform(
            _hash_features(df.withColumns(dict(features)), features)
        )
        return scored_df.select(
            *df.columns, vector_to_array("probability")[1].alias(output_col)
        )


def _hash_features(df: DataFrame, features: Features) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hasher.transform(df)
