"""Stream deduplication that tolerates skew from heavily duplicated rows."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, keeping the first row to arrive.

    Unlike a batch job, a stream would shuffle every duplicate to the task holding that key's state.
    To limit skew, each task first deduplicates locally within Arrow batches of a few thousand rows.
    """

    # Nested so that it is pickled by value and executors do not need to import this package.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )
