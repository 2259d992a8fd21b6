"""Base class and sink helpers shared by all streaming checks."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from twinledger.sources.stored import KeyedTable


class Monitor(ABC):
    """A streaming check that stores its checkpoints and results in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last committed micro-batch."""

    @abstractmethod
    def _sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream writers to start, keyed by checkpoint name."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start or resume the queries with the given trigger, e.g. ``processingTime="1 minute"``."""
        queries = []
        for name, sink in self._sinks(stream).items():
            sink = sink.option(
                "checkpointLocation", f"{self._folder}/checkpoints/{name}"
            )
            queries.append((sink.trigger(**trigger) if trigger else sink).start())
        return queries

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop the queries and return the result."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()


def upsert_into(table: KeyedTable, aggregated_stream: DataFrame) -> DataStreamWriter:
    """Build a sink that upserts the updated rows of a streaming aggregation into ``table``."""
    writer = aggregated_stream.writeStream.outputMode("update")
    return writer.foreachBatch(lambda batch_df, _batch_id: table.merge(batch_df))


def append_to(path: str, stream: DataFrame) -> DataStreamWriter:
    """Build a sink that appends to a Parquet table with exactly-once semantics."""
    return stream.writeStream.format("parquet").option("path", path)
