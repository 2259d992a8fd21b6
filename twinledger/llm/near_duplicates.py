"""Cluster near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Exact deduplication: documents with identical shingle sets are linked up front, and only one
   representative goes through the later stages.
2. Prefix filtering: each set is indexed under every (coordinate, value) pair of its signature. Two
   signatures that reach the match threshold must share a posting list within their *prefixes*:
   their rarest pairs, enough of them that the rest could not reach the threshold alone. This prunes
   boilerplate, which has long posting lists, and the many documents with no similar document.
3. Blocking: prefix posting lists with the same minimum id (the *leader*) form a *bucket*, which is
   split into blocks of bounded size. ``BlockJoin`` counts collisions within each block and verifies
   matches on the full sets. It emits one edge per merged document instead of all matching pairs.
4. Cross-block comparison: blocks in a bucket are compared only where that can still merge two
   components, so members of the largest component are not compared with each other again. The cost
   is linear for a cluster of near-duplicates, but quadratic for many texts that all fall just
   below the threshold.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from twinledger.llm.arrays import from_list_array
from twinledger.llm.components import connected_components
from twinledger.llm.frames import semi_join, pack_row, unpack_row, anti_join
from twinledger.llm.minhash import BlockJoin, SimilarityConfig
from twinledger.llm.texts import map_text_chunks
from twinledger.operators.skew import (
    join_key_stats,
    join_materialized_key_stats,
    with_group_aggregates,
)
from twinledger.runtime import materialize, get_shuffle_tasks

# Target block size in shingles; each document also adds a fixed overhead.
BLOCK_WEIGHT = 2**19
_DOCUMENT_WEIGHT = 512

_SKETCH_ARROW_TYPE = pa.struct(
    {"size": pa.int64(), "digest": pa.binary(), "signature": pa.list_(pa.int64())}
)
_SKETCH_SPARK_TYPE = "struct<size: bigint, digest: binary, signature: array<bigint>>"


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``n_shingles``, ``component_id`` (its cluster's minimum id) and ``kept``.

    A row is kept if its id equals ``component_id``. A text with no words has an empty shingle set
    and is never linked. Rows with a null id are never linked and always kept. Rows that share an id
    are treated as one document with the edges of all its texts. Texts are not truncated, other
    columns are ignored, and empty input gives empty output.
    """
    sketch = map_text_chunks(
        "text", partial(_compute_sketches, similarity), _SKETCH_SPARK_TYPE
    )
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    sketches = materialize(
        docs.select("doc_id", sketch.alias("of")).select("doc_id", "of.*")
    )
    digests = materialize(sketches.drop("signature"))

    is_linkable = col("doc_id").isNotNull() & (col("size") > 0)
    duplicates = materialize(_find_exact_duplicates(digests.where(is_linkable)))
    representatives = anti_join(
        sketches.where(is_linkable),
        duplicates,
        doc_id=col("doc_id"),
        digest=col("digest"),
    )
    members = materialize(
        _members(_compute_prefixes(representatives, similarity), docs, similarity)
    )
    components = _resolve_components(
        members, duplicates.select("doc_id", "original"), similarity
    )

    component = coalesce("component", "doc_id")
    return digests.join(components, col("doc_id") == col("node"), "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        col("doc_id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the kept rows of ``docs`` unchanged; for duplicate ids, keep the text that sorts first."""
    clusters = cluster_near_duplicates(docs, similarity).dropna(subset="doc_id")
    flagged_ids = materialize(
        clusters.groupBy("doc_id", "kept").count().where("count > 1 OR NOT kept")
    )
    unique_docs = anti_join(docs, flagged_ids, doc_id=col("doc_id"))
    duplicate_ids = flagged_ids.where("kept").select("doc_id")
    if duplicate_ids.count() == 0:
        return unique_docs
    versions = docs.select(pack_row(), "doc_id", "text").join(
        duplicate_ids, "doc_id", "left_semi"
    )
    first_row = min_by("carried", struct("text", to_json("carried"))).alias("carried")
    return unique_docs.union(unpack_row(versions.groupBy("doc_id").agg(first_row)))


def _compute_sketches(similarity: SimilarityConfig, texts: list[bytes]) -> pa.Array:
    def compute_sketch(shingles: np.ndarray) -> tuple:
        if not len(shingles):
            return 0, None, None
        digest = hashlib.blake2b(shingles, digest_size=16).digest()
        return len(shingles), digest, similarity.signature(shingles).view(np.int64)

    return pa.array(
        map(compute_sketch, similarity.shingle_sets(texts)), _SKETCH_ARROW_TYPE
    )


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return ids that share a shingle set with a smaller id, with the minimum id as ``original``."""
    digest_stats = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("n")
    )
    joined = join_key_stats(
        digests, digest_stats, ["digest"], size="n", where=col("n") > 1
    )
    return (
        joined.where("doc_id != original")
        .select("doc_id", "digest", "original")
        .distinct()
    )


def _compute_prefixes(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's colliding ``prefix`` coordinates and their bucket ``leaders``."""
    key_cols = ["coordinate", "value"]
    postings = sketches.select("doc_id", posexplode("signature").alias(*key_cols))
    list_lengths = postings.groupBy(*key_cols).agg(count("*").alias("length"))
    # Both sides are read directly from a shuffle, so Spark can split skewed lists across tasks.
    shared_postings = postings.join(
        materialize(list_lengths.where("length > 1")).hint("merge"), key_cols
    )

    longest_first = Window.partitionBy("doc_id").orderBy(desc("length"), *key_cols)
    ranked = shared_postings.withColumn("place", dense_rank().over(longest_first))
    prefix_postings = ranked.where(col("place") >= similarity.min_collisions).select(
        "doc_id", *key_cols
    )
    id_bounds = F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    collisions = with_group_aggregates(
        prefix_postings, key_cols, *id_bounds, where=col("leader") < col("last")
    )
    return collisions.groupBy("doc_id").agg(
        collect_set("coordinate").alias("prefix"),
        collect_set("leader").alias("leaders"),
    )


def _members(
    prefixes: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the documents that have a prefix collision, with their full shingle sets."""

    def compute_shingle_sets(texts: list[bytes]) -> pa.Array:
        shingle_sets = [
            shingles.view(np.int64) for shingles in similarity.shingle_sets(texts)
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    prefixes = materialize(prefixes)
    texts = semi_join(docs, prefixes, doc_id=col("doc_id"))
    joined = texts.join(prefixes.hint("merge"), "doc_id").distinct()
    return joined.select(
        *prefixes.columns,
        map_text_chunks("text", compute_shingle_sets, "array<bigint>").alias("set")
    )


def _resolve_components(
    members: DataFrame, known_edges: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    bucket_rows = members.withColumn("leader", explode("leaders")).drop("leaders")
    bucket_sizes = materialize(
        bucket_rows.groupBy("leader").agg(
            _block_count(F.sum(_weight())).alias("blocks"), count("*").alias("seats")
        )
    )
    # Replicate the leader to every block to connect a cluster that spans several blocks.
    all_blocks = sequence(lit(0), col("blocks") - 1)
    leader_blocks = when(col("doc_id") == col("leader"), all_blocks)
    # Look up only the few multi-block buckets to avoid shuffling the shingle sets.
    block_rows = (
        join_materialized_key_stats(
            bucket_rows,
            bucket_sizes,
            ["leader"],
            size="seats",
            where=col("blocks") > 1,
            how="left",
        )
        .fillna({"blocks": 1})
        .withColumn(
            "block", explode(leader_blocks.otherwise(array(_deal(col("blocks")))))
        )
        .withColumns({"probing": col("block"), "posted": col("block")})
        .withColumn("component", col("doc_id"))
    )
    components = connected_components(
        known_edges.union(_join_block_pairs(block_rows, similarity))
    )

    split_buckets = bucket_sizes.where("blocks > 1")
    if split_buckets.count() == 0:
        return components
    bucket_rows = join_materialized_key_stats(
        bucket_rows, split_buckets, ["leader"], size="seats"
    ).select(*bucket_rows.columns)
    bucket_rows = materialize(_filter_unresolved_buckets(bucket_rows, components))
    if bucket_rows.count() == 0:
        return components
    edges = materialize(
        _join_block_pairs(
            _build_block_pairs(_prune_candidates(bucket_rows, similarity)), similarity
        )
    )
    return (
        connected_components(components.union(edges)) if edges.count() else components
    )


def _filter_unresolved_buckets(
    bucket_rows: DataFrame, components: DataFrame
) -> DataFrame:
    """Keep buckets with multiple components, adding their minimum set size as ``smallest``."""
    labelled = bucket_rows.join(components, col("doc_id") == col("node"), "left")
    labelled = labelled.withColumn("component", coalesce("component", "doc_id"))
    is_unresolved = (F.min("component") < F.max("component")).alias("divided")
    min_set_size = F.min(size("set")).alias("smallest")
    return with_group_aggregates(
        labelled, ["leader"], is_unresolved, min_set_size, where=col("divided")
    )


def _prune_candidates(
    bucket_rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop sets with too many unshared shingles to reach the Jaccard threshold in their bucket."""
    bucket_rows = bucket_rows.withColumn("holder", xxhash64("doc_id", "set"))
    unshared_counts = (
        bucket_rows.select("holder", "set")
        .distinct()
        .select("holder", explode("set").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("holder").alias("holder"))
        .where("holders = 1")
        .groupBy("holder")
        .agg(count("*").alias("private"))
    )
    max_overlap = size("set") - zeroifnull("private")
    min_union = size("set") + greatest("smallest", max_overlap) - max_overlap
    candidates = bucket_rows.join(unshared_counts, "holder", "left")
    return materialize(
        candidates.where(100 * max_overlap >= similarity.min_percent * min_union)
    )


def _build_block_pairs(bucket_rows: DataFrame) -> DataFrame:
    """Pair blocks to compare each document outside a bucket's largest component with all others."""
    component_stats = bucket_rows.groupBy("leader", "component").agg(
        F.sum(_weight()).alias("weight"), count("*").alias("seats")
    )
    bucket_plans = component_stats.groupBy("leader").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        _block_count(F.sum("weight") - F.max("weight")).alias("outer"),
        _block_count(F.max("weight")).alias("inner"),
        F.sum("seats").alias("seats"),
    )
    other_blocks = col("outer")
    main_blocks = col("inner")
    is_main = col("component") == col("main")
    partner_blocks = sequence(
        lit(0), when(is_main, other_blocks).otherwise(other_blocks + main_blocks) - 1
    )
    return (
        join_key_stats(
            bucket_rows, bucket_plans, ["leader"], size="seats", where=other_blocks > 0
        )
        .withColumn(
            "block",
            when(is_main, other_blocks + _deal(main_blocks)).otherwise(
                _deal(other_blocks)
            ),
        )
        .withColumn("partner", explode(partner_blocks))
        .withColumn("probing", least("block", "partner"))
        .withColumn("posted", greatest("block", "partner"))
    )


def _join_block_pairs(block_rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Join each (``probing``, ``posted``) block pair and return the edges between component labels."""

    def join_block_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("doc_id", "ascending")])
        blocks = table["block"].to_numpy()
        labels = table["component"].to_numpy()
        shingles, offsets = from_list_array(table["set"])
        prefixes, prefix_offsets = from_list_array(table["prefix"])
        first_indexed = np.searchsorted(blocks, table["posted"][0].as_py())
        block_join = BlockJoin(
            similarity, shingles.view(np.uint64), offsets, labels, first_indexed
        )
        for i in np.flatnonzero(blocks[:-1] == table["probing"][0].as_py()):
            block_join.probe(i, prefixes[prefix_offsets[i] : prefix_offsets[i + 1]])
        is_merged = block_join.labels != labels
        return pa.table(
            {"label": labels[is_merged], "merged_into": block_join.labels[is_merged]}
        )

    group_cols = ["leader", "probing", "posted"]
    return (
        block_rows.select(*group_cols, "block", "doc_id", "component", "prefix", "set")
        .repartition(get_shuffle_tasks(block_rows.sparkSession), *group_cols)
        .groupBy(*group_cols)
        .applyInArrow(join_block_pair, "label bigint, merged_into bigint")
    )


def _weight() -> Column:
    return size("set") + _DOCUMENT_WEIGHT


def _block_count(weight: Column) -> Column:
    return ceil(weight / BLOCK_WEIGHT)


def _deal(blocks: Column) -> Column:
    return pmod(xxhash64("doc_id", "leader"), blocks)
