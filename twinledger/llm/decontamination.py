"""Detect benchmark items in documents, either verbatim or with different numbers, names and units.

Documents and items are split into token windows in both views from ``templates``, and the windows
are joined on hash. A bounded-size Bloom filter prunes nearly all document windows before the join.
It has no false negatives; a larger benchmark only raises the false positive rate. Matches at the
same offset between a document and an item form an *alignment*, which is accepted if its slots are
filled consistently.

A document's matching windows are its *trace*. Traces are deduplicated before alignment, so an
instruction shared by N documents and M items costs O(N + M) rather than O(N * M).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_except,
    arrays_zip,
    bool_or,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    row_number,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from twinledger.llm.arrays import lengths_to_offsets
from twinledger.llm.frames import map_large_rows, anti_join
from twinledger.llm.templates import NAME, WORD, Canonicaliser, TokenizedTexts
from twinledger.llm.texts import iter_text_chunks
from twinledger.operators.lookup import null_safe_join
from twinledger.runtime import materialize

_WINDOW_SCHEMA = (
    "id bigint, fingerprint bigint, is_template boolean, length bigint, position bigint, "
    "width bigint, hash bigint, "
    "slots array<struct<kind: tinyint, value: bigint, head: bigint, tail: bigint>>"
)
_DOCUMENT_KEYS = ["doc_id", "fingerprint"]

_FILTER_BITS_PER_WINDOW = 256
_MAX_FILTER_BITS = 2**27
_PROBE_SHIFTS = (0, 18, 37)

# Selects windows from a view, yielding (width, selected start positions, hashes of all windows).
WindowSelector = Callable[
    [TokenizedTexts], Iterator[tuple[int, np.ndarray, np.ndarray]]
]


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover at least ``min_coverage`` of the item, or at
    least ``passage_tokens`` of its tokens verbatim. Items shorter than a window must match in full.
    Items shorter than ``min_item_tokens`` are indistinguishable from ordinary text and never match.

    A window in which more than half the tokens are slots matches many unrelated texts. It counts
    towards coverage and consistency only if an *anchor*, a window that is at most half slots,
    matches at the same offset. An item with no anchor must match its entire template.

    Slots are consistent if names map one-to-one to their replacements, and at least
    ``min_consistency`` of the number and unit replacements are conflict-free. This threshold is
    below 1 because two numbers may be equal by chance. Replacements are compared by their first and
    last words. For a slot at the start or end of the item, the outer word is ignored, because it
    may belong to a heading or the next sentence.
    """

    window: int = 8
    min_coverage: float = 0.7
    passage_tokens: int = 13
    min_item_tokens: int = 4
    min_consistency: float = 0.7


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Flag whether each document is ``contaminated`` by ``benchmark`` (``item_id``, ``text``).

    ``n_items`` is the number of distinct item texts found. ``item_id``, ``coverage`` and ``match``
    (``verbatim`` or ``template``) describe the item with the highest coverage, and are null for a
    clean document. Ties prefer verbatim matches, then the smaller id.

    Null and empty texts never match, on either side. Rows with a duplicate or null id are evaluated
    independently on their full text. Other columns are ignored. If the benchmark is empty, every
    document is clean.
    """
    doc_keys = docs.select("doc_id", _fingerprint().alias("fingerprint"))
    return null_safe_join(
        doc_keys, _find_contaminated_docs(docs, benchmark, rule), _DOCUMENT_KEYS, "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "item_id",
        "coverage",
        "match",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the documents flagged by ``detect_contamination``, leaving other rows unchanged."""
    contaminated_keys = materialize(
        _find_contaminated_docs(docs, benchmark, rule).select(*_DOCUMENT_KEYS)
    )
    return anti_join(
        docs, contaminated_keys, doc_id=col("doc_id"), fingerprint=_fingerprint()
    )


def _fingerprint() -> Column:
    """Hash the ``text`` column to distinguish different texts that share an id."""
    return xxhash64("text")


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    item_windows = materialize(
        _extract_windows(items, "item_id", partial(_select_item_windows, rule))
    )
    width_counts = dict(item_windows.groupBy("width").count().collect())
    bloom = _build_bloom_filter(item_windows, sum(width_counts.values()))
    doc_windows = _extract_windows(
        docs, "doc_id", partial(_select_candidate_windows, bloom, sorted(width_counts))
    )
    traces = materialize(
        _group_windows_by_document(doc_windows.join(item_windows, "hash", "left_semi"))
    )

    distinct_traces = traces.groupBy("trace").agg(any_value("windows").alias("windows"))
    item_key = struct("id", "fingerprint").alias("item")
    item_windows = item_windows.select(
        item_key, "is_template", "length", "position", "width", "hash", "slots"
    )
    hits = _join_matching_windows(
        distinct_traces.select("trace", inline("windows")), item_windows
    )
    # Materialize so that Spark can split the documents of a skewed trace key across tasks.
    best_matches = materialize(_select_best_matches(_alignments(hits, rule), rule))
    return traces.drop("windows").join(best_matches, "trace")


def _group_windows_by_document(doc_windows: DataFrame) -> DataFrame:
    """Collect each document's ``windows`` and hash them into a ``trace`` digest.

    Positions are relative to the document's first matching window in the same view.
    """
    position = col("position")
    window = struct(
        col("is_template").cast("int").alias("view"),
        position.alias("found_at"),
        "hash",
        col("slots").alias("replacement"),
    )
    min_positions = (
        F.min(when(col("is_template") == view, position)) for view in (False, True)
    )
    grouped = doc_windows.groupBy(col("id").alias("doc_id"), "fingerprint").agg(
        collect_set(window).alias("windows"), array(*min_positions).alias("firsts")
    )

    def with_relative_position(entry: Column) -> Column:
        return entry.withField(
            "found_at", entry["found_at"] - col("firsts")[entry["view"]]
        )

    windows = sort_array(transform("windows", with_relative_position)).alias("windows")
    digest = unhex(sha2(to_json("windows"), 256))
    return grouped.select(*_DOCUMENT_KEYS, windows).withColumn("trace", digest)


def _is_anchor() -> Column:
    return 2 * size("slots") <= col("width")


def _join_matching_windows(
    trace_windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Join trace windows to matching item windows and add each match's ``offset``.

    Only seed windows are joined on hash alone: the anchors or, for an item with none, the window
    with the fewest slots. The remaining windows may be shared by many items and documents, so they
    are looked up only at the offsets where a seed matched.
    """
    by_slot_count = Window.partitionBy("item", "is_template").orderBy(
        size("slots"), "position"
    )
    item_windows = item_windows.withColumn(
        "leads", _is_anchor() | (row_number().over(by_slot_count) == 1)
    )
    seed_hits = trace_windows.join(item_windows.where("leads"), "hash")
    seed_hits = seed_hits.withColumn("offset", col("found_at") - col("position"))
    offsets = (
        seed_hits.where("is_template").select("trace", "item", "offset").distinct()
    )
    candidates = offsets.join(item_windows.where("NOT leads"), "item")
    candidates = candidates.withColumn("found_at", col("position") + col("offset"))
    return seed_hits.unionByName(
        candidates.join(trace_windows, ["trace", "found_at", "hash"])
    )


def _alignments(hits: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return the item positions ``covered`` by each valid alignment.

    An alignment is valid if its slots are consistent and it has an anchor or covers the whole item.
    """
    positions = sequence("position", col("position") + col("width") - 1)
    alignments = hits.groupBy("trace", "item", "is_template", "length", "offset").agg(
        bool_or(_is_anchor()).alias("anchored"),
        _collect_array_union(positions).alias("covered"),
        _collect_array_union(arrays_zip("slots", "replacement")).alias("pairs"),
    )
    alignments = alignments.where(col("anchored") | (size("covered") == col("length")))
    name_pairs = F.filter("pairs", lambda pair: pair["slots"]["kind"] == NAME)
    quantity_pairs = array_except("pairs", name_pairs)
    name_collisions = _count_extra_values(
        name_pairs["replacement"]["value"], name_pairs["slots"]["value"]
    )
    is_one_to_one = _count_conflicts(name_pairs) + name_collisions == 0
    max_conflicts = (1 - rule.min_consistency) * size(quantity_pairs)
    return alignments.where(
        is_one_to_one & (_count_conflicts(quantity_pairs) <= max_conflicts)
    )


def _count_conflicts(pairs: Column) -> Column:
    """Count replacements that conflict with another replacement of the same slot value."""

    def count_for_field(field: str) -> Column:
        comparable = F.filter(
            pairs,
            lambda pair: (pair["slots"][field] != 0)
            & (pair["replacement"][field] != 0),
        )
        return _count_extra_values(
            comparable["slots"]["value"], comparable["replacement"][field]
        )

    return greatest(count_for_field("head"), count_for_field("tail"))


def _select_best_matches(alignments: DataFrame, rule: ContaminationRule) -> DataFrame:
    token_counts = alignments.groupBy("trace", "item", "is_template", "length").agg(
        size(_collect_array_union(col("covered"))).alias("tokens")
    )
    coverage = col("tokens") / col("length")
    is_passage = ~col("is_template") & (col("tokens") >= rule.passage_tokens)
    sort_key = struct((-coverage).alias("negated"), "is_template", "item.id")
    return (
        token_counts.where(is_passage | (coverage >= rule.min_coverage))
        .groupBy("trace")
        .agg(count_distinct("item").alias("n_items"), F.min(sort_key).alias("best"))
        .select(
            "trace",
            "n_items",
            col("best.id").alias("item_id"),
            (-col("best.negated")).alias("coverage"),
            when(col("best.is_template"), "template")
            .otherwise("verbatim")
            .alias("match"),
        )
    )


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _count_extra_values(keys: Column, values: Column) -> Column:
    """Return the number of distinct key-value pairs minus the number of distinct keys."""
    entries = zip_with(keys, values, lambda key, value: array(key, value))
    return size(array_distinct(entries)) - size(array_distinct(keys))


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> np.ndarray:
    num_bits = min(
        2 ** ((num_windows + 1) * _FILTER_BITS_PER_WINDOW).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = [
        shiftrightunsigned("hash", shift).bitwiseAND(num_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    nonzero_words = (
        windows.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, cast(bit & 63 AS int))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, dtype=np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _select_item_windows(
    rule: ContaminationRule, view: TokenizedTexts
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    lengths = np.diff(view.bounds)
    width_by_position = np.repeat(np.minimum(lengths, rule.window), lengths)
    for width in range(min(rule.min_item_tokens, rule.window), rule.window + 1):
        hashes = view.window_hashes(width)
        yield width, np.flatnonzero(width_by_position[: len(hashes)] == width), hashes


def _select_candidate_windows(
    bloom: np.ndarray, widths: list[int], view: TokenizedTexts
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    def is_bit_set(hashes: np.ndarray, shift: int) -> np.ndarray:
        bit = (hashes.view(np.int64) >> shift) & (64 * len(bloom) - 1)
        return (bloom[bit >> 6] >> (bit & 63)) & 1 == 1

    for width in widths:
        hashes = view.window_hashes(width)
        starts = np.flatnonzero(is_bit_set(hashes, _PROBE_SHIFTS[0]))
        for shift in _PROBE_SHIFTS[1:]:
            starts = starts[is_bit_set(hashes[starts], shift)]
        yield width, starts, hashes


def _extract_windows(
    rows: DataFrame, id_column: str, select_windows: WindowSelector
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonicaliser = Canonicaliser()
        for batch in batches:
            row_keys = batch.drop_columns("text")
            for texts in iter_text_chunks(batch["text"]):
                for view in canonicaliser.views(texts):
                    for width, starts, hashes in select_windows(view):
                        if len(starts):
                            yield _build_window_batch(
                                row_keys, view, width, starts, hashes
                            )
                row_keys = row_keys.slice(len(texts))

    keys = col(id_column).cast("bigint").alias("id"), _fingerprint().alias(
        "fingerprint"
    )
    return map_large_rows(
        rows.select(*keys, col("text").cast("string")), process_batches, _WINDOW_SCHEMA
    )


def _build_window_batch(
    row_keys: pa.RecordBatch,
    view: TokenizedTexts,
    width: int,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    starts, text_indices = view.usable(starts, width)
    token_indices = starts[:, None] + np.arange(width)
    is_slot = view.kinds[token_indices] != WORD
    slot_indices = token_indices[is_slot]
    slot_values = (
        words.view(np.int64)
        for words in (view.values[slot_indices], *view.end_words(slot_indices))
    )
    fields = [view.kinds[slot_indices].view(np.int8), *slot_values]
    slots = pa.StructArray.from_arrays(fields, ["kind", "value", "head", "tail"])
    slot_offsets = pa.array(lengths_to_offsets(is_slot.sum(axis=1)), pa.int32())
    return pa.record_batch(
        {
            "id": row_keys["id"].take(text_indices),
            "fingerprint": row_keys["fingerprint"].take(text_indices),
            "is_template": np.full(len(starts), view.is_template),
            "length": np.diff(view.bounds)[text_indices],
            "position": starts - view.bounds[text_indices],
            "width": np.full(len(starts), width),
            "hash": hashes[starts].view(np.int64),
            "slots": pa.ListArray.from_arrays(slot_offsets, slots),
        }
    )
