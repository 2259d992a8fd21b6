"""Queries that run each corpus operator with production settings on a data folder's full tables."""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    inline,
    lit,
    sha2,
    size,
    transform,
)

from twinledger.llm.decontamination import detect_contamination
from twinledger.llm.encoding import Encoder
from twinledger.llm.graph_search import search
from twinledger.llm.language import fit_language_model
from twinledger.llm.minhash import SimilarityConfig
from twinledger.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix
from twinledger.llm.near_duplicates import cluster_near_duplicates
from twinledger.llm.neighbour_graph import build_graph
from twinledger.llm.pseudonyms import pseudonymise
from twinledger.llm.quality import MIN_SCORE, QualityModel, fit_quality_model
from twinledger.llm.secret_scan import KNOWN_KINDS, find_secret_spans
from twinledger.llm.sharding import assign_shards, record_size_bytes, text_digest
from twinledger.llm.texts import word_count
from twinledger.llm.token_files import read_token_files, write_token_files
from twinledger.runtime import materialize, resolve_output_folder
from twinledger.sources.tables import ensure_min_parallelism, read_table

_log = logging.getLogger(__name__)

SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
SECRET_SETTING = "spark.twinledger.pseudonyms.secret"
NEIGHBOURS = 20
QUERY_STRIDE = 20
VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1

_DEMO_SECRET = "for trial runs only"


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size_bytes("text").alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        text_digest("text").alias("identity"),
    )
    return assign_shards(entries, "size", "identity", ["doc_id"], shards=SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document, using the secret configured in ``SECRET_SETTING``."""
    secret = spark.conf.get(SECRET_SETTING, _DEMO_SECRET)
    if secret == _DEMO_SECRET:
        _log.warning("%s is not set, so anyone can restore these texts", SECRET_SETTING)
    pseudonymised = _read_documents(spark, data_dir).select(
        "doc_id", inline(array(pseudonymise("text", secret)))
    )
    return pseudonymised.select(
        "doc_id",
        "text",
        size("spans").cast("bigint").alias("n_replaced"),
        _format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word contribution to a mix with source weights cycling 5, 2, 1."""
    docs = _read_documents(spark, data_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    return plan_mix(
        doc_sizes, "size", MixConfig(assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS))
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "rate",
        "copies",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity over four-word shingles."""
    return cluster_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of every 20th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % QUERY_STRIDE == 0)
    return search(build_graph(embeddings), queries, NEIGHBOURS)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for those of a known kind."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    findings = _read_documents(spark, data_dir).select(
        "doc_id", find_secret_spans("text").alias("found")
    )
    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KNOWN_KINDS
        ),
        sha2(_format_spans(filter_by_kind(*KNOWN_KINDS)), 256).alias("base_sha256"),
        _format_spans(col("found")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% held-out split."""
    docs = _read_documents(spark, data_dir)
    prediction = fit_language_model(docs.where(~held_out())).identify("text")
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id",
        held_out().alias("held_out"),
        col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.rejected",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality probability with a model trained without held-out labels."""
    score = train_quality_model(spark, data_dir).score("text")
    scored = _read_documents(spark, data_dir).select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's location and checksum."""
    vocabulary_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    folder = resolve_output_folder(spark, output_dir, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, folder, Encoder(vocabulary_path, END_ID, by_word=True))
    return read_token_files(spark, folder, with_ids=False)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or re-parameterised."""
    return detect_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on a data folder's documents and labels, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return fit_quality_model(_read_documents(spark, data_dir), labels)


def held_out() -> Column:
    """Return true for the 25% of ids whose labels are excluded from training; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, "documents"))


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return format_string("%s:%d:%d", span["kind"], span["start"], span["end"])

    return array_join(transform(spans, format_span), ",")
