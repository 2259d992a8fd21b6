"""A stored history of reconciliation *breaks*: washes that reached one system before the other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    greatest,
    least,
    lit,
    unix_date,
    when,
)

from twinledger.functions.columns import any_null
from twinledger.functions.dates import to_utc_date
from twinledger.model import LEFT, RIGHT, SIDES, WASH_KEY
from twinledger.operators.batches import split_by_time
from twinledger.operators.sides import on_side, stack_sides
from twinledger.runtime import resolve_output_folder
from twinledger.sources.stored import KeyedTable
from twinledger.sources.tables import read_table, read_washes

# Sentinels for "in the initial extract" and "not arrived" that sort before and after all real days.
_INITIAL_LOAD_DAY = -(2**31)
_NEVER_ARRIVED_DAY = 2**31 - 1

_ARRIVAL_COLUMNS = tuple(f"{side}_since" for side in SIDES)
_SCHEMA = (
    "esn string, wash_date string, left_since int, right_since int, "
    "side string, opened_on date, closed_on date, status string"
)


class BreakHistory:
    """The first arrival day of each wash key on each side, updated incrementally from the feed.

    Keys without a break are stored too, so that a later message cannot open one for them. A merge
    keeps the earliest arrival, so the result is independent of order, batch boundaries and replays.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._keys = KeyedTable(spark, f"{folder}/keys", _SCHEMA, WASH_KEY, "wash_date")

    def seed(self, left: DataFrame, right: DataFrame) -> None:
        """Store the keys of the two extracts, unless the history is already seeded."""
        washes = stack_sides(left, right).withColumn("day", lit(_INITIAL_LOAD_DAY))
        self._keys.seed(_get_earliest_arrivals(_select_arrival_days(washes)))

    def merge(self, messages: DataFrame) -> None:
        """Merge one feed batch, reading only the affected months and writing only its keys."""
        dated_messages = messages.withColumn("day", unix_date(to_utc_date("sent_at")))
        self._keys.accumulate(
            _select_arrival_days(dated_messages), _get_earliest_arrivals
        )

    def breaks(self) -> DataFrame:
        """Return each break with its open and close dates and the ``side`` the wash reached first."""
        return self._keys.read().dropna(subset="status").drop(*_ARRIVAL_COLUMNS)


def incremental_break_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the history from the extracts, merge the feed in batches, and return the breaks."""
    history = BreakHistory(spark, resolve_output_folder(spark, output_dir, "breaks"))
    history.seed(*read_washes(spark, data_dir))
    for batch in split_by_time(read_table(spark, data_dir, "wash_feed"), "sent_at"):
        history.merge(batch)
    return history.breaks()


def _select_arrival_days(df: DataFrame) -> DataFrame:
    arrival_days = (
        when(on_side(side), col("day")).otherwise(_NEVER_ARRIVED_DAY) for side in SIDES
    )
    is_valid = col("side").isin(*SIDES) & ~any_null(WASH_KEY)
    return (
        df.where(is_valid)
        .select(*WASH_KEY, *arrival_days)
        .toDF(*WASH_KEY, *_ARRIVAL_COLUMNS)
    )


def _get_earliest_arrivals(arrivals: DataFrame) -> DataFrame:
    earliest_days = [F.min(name).alias(name) for name in _ARRIVAL_COLUMNS]
    return _with_break_columns(arrivals.groupBy(*WASH_KEY).agg(*earliest_days))


def _with_break_columns(keys: DataFrame) -> DataFrame:
    first_arrival = least(*_ARRIVAL_COLUMNS)
    second_arrival = greatest(*_ARRIVAL_COLUMNS)
    break_columns = {
        "side": when(col("left_since") == first_arrival, LEFT).otherwise(RIGHT),
        "opened_on": when(
            first_arrival != _INITIAL_LOAD_DAY, date_from_unix_date(first_arrival)
        ),
        "closed_on": when(
            second_arrival != _NEVER_ARRIVED_DAY, date_from_unix_date(second_arrival)
        ),
        "status": when(second_arrival == _NEVER_ARRIVED_DAY, "open").otherwise(
            "closed"
        ),
    }
    return keys.withColumns(
        {
            name: when(first_arrival < second_arrival, expr)
            for name, expr in break_columns.items()
        }
    )
