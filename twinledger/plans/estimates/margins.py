"""Approximate drift quantiles for every margin statistic."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from twinledger.functions.columns import column_name_at
from twinledger.functions.verdicts import percent_difference
from twinledger.model import MARGIN_PREFIX, STATS_KEY
from twinledger.operators.cells import pack_sides, to_double_array, explode_paired_cells
from twinledger.operators.number_pairs import coarse_pairs
from twinledger.operators.ordered import exact_quantiles
from twinledger.operators.skew import SkewedKeys
from twinledger.plans.stats.rules import read_aligned_stats
from twinledger.runtime import materialize

_QUANTILE_LEVELS = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Each key's values are quantized to this many steps per side, keeping rank error below 0.4 percent.
_STEPS = 500


def approx_drift_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the absolute percent difference for each margin column.

    Rank error is within 0.5 percent. Exact quantiles are computed after quantizing each key's
    values to 500 steps, which changes only keys with more rows than that. A row therefore affects
    the result only through its own key's pairs.
    """
    left, right = read_aligned_stats(spark, data_dir)
    margin_columns = [name for name in left.columns if name.startswith(MARGIN_PREFIX)]
    left, right = pack_sides(left, right, STATS_KEY, to_double_array(margin_columns))
    join_quantized = partial(coarse_pairs, keys=STATS_KEY, steps=_STEPS)
    cells = SkewedKeys(left, right, STATS_KEY).combine(
        left, right, cold=_join_cells, hot=join_quantized
    )
    quantiles = exact_quantiles(
        cells, ["position"], _abs_percent_difference(), col("pairs"), _QUANTILE_LEVELS
    )
    pair_count = col("weight").alias("pairs")
    return quantiles.select(
        column_name_at(margin_columns).alias("column_name"),
        pair_count,
        *_QUANTILE_LEVELS
    )


def _join_cells(left: DataFrame, right: DataFrame) -> DataFrame:
    pairs = materialize(left.join(right, list(STATS_KEY)))
    return explode_paired_cells(pairs).withColumn("pairs", lit(1))


def _abs_percent_difference() -> Column:
    return F.abs(percent_difference(col("left_value"), col("right_value")))
