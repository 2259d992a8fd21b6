"""Read and write a tokenised corpus as flat binary files that a trainer can memory-map.

A folder holds the documents in ascending ``doc_id`` order, split into parts. Each part has three
headerless files of little-endian integers:

- ``<part>.tokens``: the concatenated token ids of its documents, unsigned 16-bit, or 32-bit if the
  vocabulary requires it;
- ``<part>.offsets``: the unsigned 64-bit start offset of each document, plus the final end offset;
- ``<part>.documents``: each document's signed 64-bit id.

The Parquet table ``manifest`` lists the parts, each with its ``base``: the total token count of all
preceding parts. It is written last, so a folder without one is incomplete.
"""

import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from twinledger.functions.columns import total
from twinledger.llm.encoding import Encoder
from twinledger.llm.frames import map_large_rows
from twinledger.sources.folders import Folder

# Sentinel value stored for a null ``doc_id``.
NULL_DOC_ID = -(2**63)

_FILE_KINDS = ("tokens", "offsets", "documents")
_PART_SCHEMA = "part int, documents bigint, tokens bigint, token_bytes int"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
_DOCUMENTS_PER_READ = 1024


def write_token_files(
    docs: DataFrame, folder: str, encoder: Encoder, *, part_bytes: int = 2**27
) -> DataFrame:
    """Encode all documents into parts of about ``part_bytes`` of text, and return the manifest.

    A null text is stored as just the end-of-text token. Null ids sort first, and rows that share an
    id are ordered by text. No text is truncated, other columns are ignored, and empty input
    produces no parts.

    Part files get their final names only when complete, so task retries are safe. ``folder`` must
    be accessible to both Spark and PyArrow, and must not already contain a corpus.
    """
    spark = docs.sparkSession
    if "_SUCCESS" in Folder(spark, f"{folder}/manifest").names():
        raise FileExistsError(f"{folder} already holds a tokenised corpus")
    df = docs.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )
    text_bytes = df.agg(total(octet_length("text"))).first()[0]
    num_parts = max(-(-text_bytes // part_bytes), spark.sparkContext.defaultParallelism)
    sorted_df = df.repartitionByRange(num_parts, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    write_partition = partial(_write_part, Folder(spark, folder).uri, encoder)
    parts_df = map_large_rows(sorted_df, write_partition, _PART_SCHEMA)
    # This window processes only one row per part.
    part_window = Window.partitionBy("token_bytes").orderBy("part")
    base_offset = F.sum("tokens").over(part_window) - col("tokens")
    parts_df.withColumn("base", base_offset).write.mode("overwrite").parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per part, with its ``documents``, ``tokens``, ``token_bytes`` and ``base``."""
    return spark.read.schema(f"{_PART_SCHEMA}, base bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, *, with_ids: bool = True
) -> DataFrame:
    """Read each document's corpus offset ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    The checksum is computed over little-endian 32-bit token ids, regardless of their stored width.
    """
    manifest = read_manifest(spark, folder)
    schema = f"{_DOCUMENT_SCHEMA}, ids array<bigint>" if with_ids else _DOCUMENT_SCHEMA
    read_partition = partial(_read_parts, Folder(spark, folder).uri, with_ids)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )


class TokenPartReader:
    """Random access to the documents of one part, without Spark.

    Files on a local or mounted disk are memory-mapped; those in a remote store use range reads.
    """

    def __init__(self, folder: str, part: int, token_bytes: int) -> None:
        self._tokens, offsets_file, documents_file = (
            _open_part_file(folder, part, kind) for kind in _FILE_KINDS
        )
        self._token_bytes = token_bytes
        self.offsets = np.frombuffer(offsets_file.read_buffer(), "<u8")
        self.doc_ids = np.frombuffer(documents_file.read_buffer(), "<i8")

    def tokens(self, start_doc: int, stop_doc: int) -> np.ndarray:
        """Return the concatenated token ids of the documents at indices ``start_doc:stop_doc``."""
        start, end = (
            int(self.offsets[index]) * self._token_bytes
            for index in (start_doc, stop_doc)
        )
        self._tokens.seek(start)
        return np.frombuffer(
            self._tokens.read_buffer(end - start), f"<u{self._token_bytes}"
        )


def _write_part(
    folder: str, encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    part = TaskContext.get().partitionId()
    num_docs = 0
    num_tokens = 0
    with ExitStack() as stack:
        files = {
            kind: stack.enter_context(_create_part_file(folder, part, kind))
            for kind in _FILE_KINDS
        }
        files["offsets"].write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            files["documents"].write(
                batch["doc_id"].fill_null(NULL_DOC_ID).to_numpy().astype("<i8")
            )
            num_docs += batch.num_rows
            for token_ids, end_offsets in encoder.encode(batch["text"]):
                files["tokens"].write(token_ids)
                files["offsets"].write((end_offsets + num_tokens).astype("<u8"))
                num_tokens += len(token_ids)
    summary = {
        "part": pa.array([part], pa.int32()),
        "documents": [num_docs],
        "tokens": [num_tokens],
        "token_bytes": pa.array([encoder.token_bytes], pa.int32()),
    }
    yield pa.record_batch(summary)


def _read_parts(
    folder: str, with_ids: bool, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        reader = TokenPartReader(folder, entry["part"], entry["token_bytes"])
        for start_doc in range(0, entry["documents"], _DOCUMENTS_PER_READ):
            stop_doc = min(start_doc + _DOCUMENTS_PER_READ, entry["documents"])
            offsets = reader.offsets[start_doc : stop_doc + 1].astype(np.int64)
            token_ids = reader.tokens(start_doc, stop_doc).astype("<u4")
            doc_tokens = [
                token_ids[start:end] for start, end in pairwise(offsets - offsets[0])
            ]
            doc_ids = reader.doc_ids[start_doc:stop_doc]
            columns = {
                "doc_id": pa.array(doc_ids, mask=doc_ids == NULL_DOC_ID),
                "start": offsets[:-1] + entry["base"],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [zlib.crc32(tokens) for tokens in doc_tokens],
            }
            if with_ids:
                columns["ids"] = pa.array(
                    [tokens.astype(np.int64) for tokens in doc_tokens]
                )
            yield pa.record_batch(columns)


@contextmanager
def _create_part_file(folder: str, part: int, kind: str) -> Iterator[pa.NativeFile]:
    filesystem, path = _resolve_part_path(folder, part, kind)
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}.partial"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _open_part_file(folder: str, part: int, kind: str) -> pa.NativeFile:
    filesystem, path = _resolve_part_path(folder, part, kind)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    return pa.memory_map(path) if is_local else filesystem.open_input_file(path)


def _resolve_part_path(folder: str, part: int, kind: str) -> tuple[fs.FileSystem, str]:
    filesystem, root = fs.FileSystem.from_uri(folder)
    return filesystem, f"{root}/{part:06d}.{kind}"
