"""Crash-safe Parquet tables that are written incrementally in batches.

Each batch is written to its own folder and committed by creating a marker file. A partially written
batch is invisible to readers and is overwritten on retry. Each table supports one writer at a time.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from twinledger.functions.dates import UNDATED, month_period
from twinledger.operators.lookup import LookupTable, null_safe_join
from twinledger.operators.skew import estimate_task_count
from twinledger.runtime import materialize, run_concurrently, get_shuffle_tasks
from twinledger.sources.folders import Folder
from twinledger.sources.tables import literal_table, write_table

_log = logging.getLogger(__name__)

# A keyed table compacts its change log into a new snapshot after this many batches.
SNAPSHOT_EVERY = 32


@dataclass(frozen=True)
class TableLayout:
    """The schema and optional partition column of a stored table."""

    schema: str
    split_by: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names


class BatchLog:
    """One or more append-only tables whose batches are committed together atomically."""

    def __init__(
        self, spark: SparkSession, folder: str, **layouts: TableLayout
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._layouts = layouts
        self._markers = Folder(spark, f"{folder}/_committed")
        self._written: set[int] = set()

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(int(name) for name in self._markers.names() if name.isdigit())

    def append(self, batch_id: int | None = None, **tables: DataFrame) -> None:
        """Write and commit a batch for every table, using the next batch ID by default.

        Appending with an already committed ``batch_id`` is a no-op, so retries are idempotent.
        """
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return
        if batch_id is None:
            batch_id = max(committed_ids, default=-1) + 1
        writes = [
            partial(self._write, name, tables[name], batch_id) for name in self._layouts
        ]
        run_concurrently(self._spark, *writes)
        self._markers.mark(str(batch_id))
        self._written.add(batch_id)
        _log.info("committed batch %d in %s", batch_id, self._folder)

    def read(self, table: str, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(table, batch_ids).drop("batch")

    def read_numbered(
        self, table: str, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Like ``read``, but include each row's batch ID in a ``batch`` column."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        return self._read(table, [f"batch={batch_id}" for batch_id in batch_ids])

    def parts(self, table: str, batch_id: int) -> list[str]:
        """List the values of the ``split_by`` partition column present in a batch."""
        names = Folder(self._spark, f"{self._folder}/{table}/batch={batch_id}").names()
        return [name.partition("=")[2] for name in names if "=" in name]

    def read_parts(
        self, table: str, batch_by_partition: Mapping[str, int]
    ) -> DataFrame:
        """Read each given partition from its batch, without listing or opening other files."""
        column = self._layouts[table].split_by
        folders = [
            f"batch={batch_id}/{column}={value}"
            for value, batch_id in batch_by_partition.items()
        ]
        return self._read(table, folders).drop("batch")

    def release(self, needed: Collection[int]) -> None:
        """Delete the data of batches written by this instance, except those in ``needed``."""
        for batch_id in self._written.difference(needed):
            for table in self._layouts:
                Folder(self._spark, f"{self._folder}/{table}/batch={batch_id}").remove()
            self._written.remove(batch_id)

    def _read(self, table: str, folders: Sequence[str]) -> DataFrame:
        schema = f"{self._layouts[table].schema}, batch bigint"
        if not folders:
            return literal_table(self._spark, schema, [])
        base_path = f"{self._folder}/{table}"
        reader = self._spark.read.schema(schema).option("basePath", base_path)
        rows = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        return rows.select(*self._layouts[table].columns, "batch")

    def _write(self, table: str, rows: DataFrame, batch_id: int) -> None:
        layout = self._layouts[table]
        rows = rows.select(*layout.columns)
        write_table(
            rows, f"{self._folder}/{table}/batch={batch_id}", split_by=layout.split_by
        )


class MonthlyTable:
    """A table partitioned by the month of a ``date`` column, with per-month reads and overwrites.

    Rows without a valid date, or all rows if ``date`` is None, go to the ``UNDATED`` partition.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, date: str | None
    ) -> None:
        self._month = month_period(date) if date else lit(UNDATED)
        self._columns = TableLayout(schema).columns
        self.log = BatchLog(
            spark, folder, rows=TableLayout(f"{schema}, month string", "month")
        )

    def months_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct months in ``rows``; the calendar bounds the result size."""
        return {month for (month,) in rows.select(self._month).distinct().collect()}

    def replace(self, batch_id: int, rows: DataFrame, max_rows: int = 0) -> None:
        """Overwrite the month partitions in ``rows``, unless the batch is already committed.

        ``max_rows`` is an optional upper bound on the row count, used to limit sort task size.
        """
        rows = rows.select(self._month.alias("month"), *self._columns)
        sort_keys = rows.columns
        num_tasks = max(
            get_shuffle_tasks(rows.sparkSession), estimate_task_count(rows, max_rows)
        )
        sorted_rows = rows.repartitionByRange(
            num_tasks, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        self.log.append(batch_id, rows=sorted_rows)

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the given month partitions, or all of them by default."""
        batch_by_month = {
            m: batch_id
            for m, batch_id in self.current().items()
            if months is None or m in months
        }
        return self.log.read_parts("rows", batch_by_month).drop("month")

    def current(self) -> dict[str, int]:
        """Map each month to the ID of the latest batch that wrote it."""
        batch_ids = self.log.batches()
        return {
            m: batch_id
            for batch_id in batch_ids
            for m in self.log.parts("rows", batch_id)
        }


class KeyedTable:
    """A merge-on-read table with one row per null-safe key, where merges write only changed rows.

    If ``date`` names a key column, lookups read only the matching month partitions and compaction
    rewrites only the months that changed. Superseded data is retained until the next compaction so
    that in-flight reads can finish. Only data written by this instance is ever cleaned up.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        date: str | None = None,
    ) -> None:
        self._keys = list(keys)
        storage_schema = f"{schema}, deleted boolean"
        self._snapshots = MonthlyTable(
            spark, f"{folder}/snapshots", storage_schema, date
        )
        self._changes = BatchLog(
            spark, f"{folder}/changes", rows=TableLayout(storage_schema)
        )

    def seed(self, rows: DataFrame) -> None:
        """Write the initial snapshot, unless the table is already seeded."""
        self._snapshots.replace(0, rows.withColumn("deleted", lit(False)))

    def merge(self, upserts: DataFrame, deletes: DataFrame | None = None) -> None:
        """Apply ``upserts`` and delete the keys in ``deletes``. Each key may appear only once."""
        changes = upserts.withColumn("deleted", lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self._keys, lit(True).alias("deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._changes.append(max(self._changes.batches(), default=0) + 1, rows=changes)
        pending_ids = self._pending()
        if len(pending_ids) >= SNAPSHOT_EVERY:
            self._changes.release(needed=pending_ids)
            self._snapshots.log.release(needed=self._snapshots.current().values())
            # Keep the new tombstones so a month whose rows were all deleted is still overwritten.
            changed_months = self._snapshots.months_of(
                self._changes.read("rows", pending_ids)
            )
            self._snapshots.replace(
                pending_ids[-1], materialize(self._latest(changed_months))
            )

    def accumulate(
        self, rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Aggregate ``rows`` with the stored rows for the same keys and upsert the result.

        ``aggregate`` must return one row per key and accept its own output as input.
        """
        incoming = materialize(aggregate(rows))
        self.merge(aggregate(incoming.unionByName(self.read(only=incoming))))

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``only``.

        ``only`` must be materialized and have unique keys.
        """
        if only is None:
            return self._latest().where("NOT deleted").drop("deleted")
        key_filter = LookupTable(only.select(*self._keys), self._keys)
        latest = self._latest(self._snapshots.months_of(only), key_filter)
        return latest.where("NOT deleted").drop("deleted")

    def _latest(
        self, months: set[str] | None = None, key_filter: LookupTable | None = None
    ) -> DataFrame:
        """Return the latest row per key, including tombstones written since the last snapshot."""
        pending_ids = self._pending()
        snapshot = self._snapshots.read(months).where("NOT deleted")
        changes = self._changes.read_numbered("rows", pending_ids)
        if key_filter:
            snapshot, changes = (
                key_filter.join(df, "left_semi") for df in (snapshot, changes)
            )
        unchanged = null_safe_join(
            snapshot, changes.select(*self._keys), self._keys, "left_anti"
        )
        if len(pending_ids) > 1:
            latest_batch_id = F.max("batch").over(Window.partitionBy(*self._keys))
            changes = changes.withColumn("newest", latest_batch_id).where(
                "batch = newest"
            )
        return unchanged.unionByName(changes.select(*snapshot.columns))

    def _pending(self) -> list[int]:
        """Return the IDs of the change batches committed since the last snapshot."""
        last_snapshot_id = max(self._snapshots.log.batches(), default=0)
        return [
            batch_id
            for batch_id in self._changes.batches()
            if batch_id > last_snapshot_id
        ]
