"""Split a log into batches for replay through an incremental job."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros


def split_by_time(
    df: DataFrame, timestamp_col: str, num_batches: int = 2
) -> list[DataFrame]:
    """Split rows into equal intervals of a non-null timestamp, allowing predicate pushdown."""
    micros = unix_micros(timestamp_col)
    min_micros, max_micros = df.agg(F.min(micros), F.max(micros)).first()
    if min_micros is None:
        return [df]
    span = max_micros + 1 - min_micros
    boundaries = [
        timestamp_micros(lit(min_micros + span * i // num_batches))
        for i in range(num_batches + 1)
    ]
    timestamp = col(timestamp_col)
    return [
        df.where((start <= timestamp) & (timestamp < end))
        for start, end in pairwise(boundaries)
    ]
