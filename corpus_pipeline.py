"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage is a function of ``(spark, docs, sf_dir)``. ``sf_dir`` is the data directory containing
the Parquet tables ``documents``, ``labels`` and ``benchmark``. All stages but the last return rows
of ``docs`` unmodified, including extra columns, and empty input produces empty output. See the
operators in ``twinledger.llm`` for how nulls, ties and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from twinledger.errors import InputError
from twinledger.llm.decontamination import decontaminate
from twinledger.llm.mixing import MixConfig, assign_cyclic_weights, sample_mix
from twinledger.llm.near_duplicates import drop_near_duplicates
from twinledger.llm.quality import filter_by_quality
from twinledger.llm.queries import SHARDS, SOURCE_WEIGHTS, train_quality_model
from twinledger.llm.sharding import shard_documents, write_shards
from twinledger.llm.texts import word_count
from twinledger.runtime import build_session, resolve_output_folder
from twinledger.sources.folders import Folder
from twinledger.sources.tables import read_table, write_table

_INPUT_TABLES = ("documents", "labels", "benchmark")
_INPUTS_MARKER = "_inputs-"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled data in ``sf_dir``.

    Null text is treated as empty, and identical texts get the same prediction. If there are no
    labels, all documents are kept.
    """
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (80% similarity on five-word shingles).

    Rows with no words or a null ID are always kept. Rows sharing an ID are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item, including duplicates. Null texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so per-source word counts match the source weights.

    A null source forms its own group, null text counts as zero words, and duplicate rows get the
    same number of copies.
    """
    return sample_mix(
        docs, word_count("text"), MixConfig(assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Copies of a text get the same shard but distinct slots."""
    return shard_documents(docs, shards=SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", remove_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet for the next stage to read.

    Rerunning with the same ``output_dir`` resumes after the last completed stage. Raises
    ``InputError`` if the input files have changed, since the saved outputs are then stale.
    """
    output_root = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    _write_inputs_marker(spark, output_root, sf_dir)
    resuming = True
    for name, stage in STAGES:
        path = f"{output_root}/{name}"
        resuming = resuming and "_SUCCESS" in Folder(spark, path).names()
        if not resuming:
            write_table(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs


def _write_inputs_marker(spark: SparkSession, output_root: str, sf_dir: str) -> None:
    """Write a marker with a hash of the input paths, sizes and mtimes, without opening the files."""
    table_paths = [f"{sf_dir}/{name}.parquet" for name in _INPUT_TABLES]
    files_df = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    digest = F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    marker = _INPUTS_MARKER + files_df.agg(digest).first()[0]
    output_folder = Folder(spark, output_root)
    if any(
        name.startswith(_INPUTS_MARKER) and name != marker
        for name in output_folder.names()
    ):
        raise InputError(
            f"{output_root} holds a run over other input files; choose a new folder"
        )
    output_folder.mark(marker)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds the Parquet tables")
    parser.add_argument(
        "output_dir", help="folder that receives each stage and the shards"
    )
    arguments = parser.parse_args()
    sharded = run(build_session(), arguments.data_dir, arguments.output_dir)
    write_shards(sharded, f"{arguments.output_dir}/shards")
    print(f"{sharded.count():,} rows written to {arguments.output_dir}/shards")
