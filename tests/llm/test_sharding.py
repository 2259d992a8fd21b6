"""Tests for bin packing against naive best-fit decreasing, and for shard contents and balance."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, read_table_rows
from tests.support import create_df, collect_row_counts
from twinledger.llm.bin_packing import (
    Bin,
    BinTree,
    best_fit_decreasing,
    compute_balanced_capacity,
)
from twinledger.llm.queries import shard_plan
from twinledger.llm.sharding import assign_shards, shard_documents, write_shards


def naive_best_fit_decreasing(sizes, capacity):
    """Return the bin assigned to each item, in descending order of item size."""
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (space, bin_id) for bin_id, space in enumerate(free_space) if space >= size
        ]
        if not candidates:
            free_space.append(capacity)
        assignments.append(min(candidates)[1] if candidates else len(free_space) - 1)
        free_space[assignments[-1]] -= size
    return assignments


def build_histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(len(slots_by_shard)))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 40), max_size=150), st.integers(1, 60))
def test_run_length_packing_matches_naive_packing(sizes, capacity):
    runs = best_fit_decreasing(build_histogram(sizes), capacity, None)
    assignments = [run.bin for run in runs for _ in range(run.first, run.last + 1)]
    assert assignments == naive_best_fit_decreasing(sizes, capacity)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(8, 500), min_size=1, max_size=150), st.integers(1, 8))
def test_fixed_bin_count_balances_loads_within_one_item(sizes, bins):
    loads = [0] * bins
    for run in best_fit_decreasing(
        build_histogram(sizes),
        compute_balanced_capacity(build_histogram(sizes), bins),
        bins,
    ):
        loads[run.bin] += run.size * (run.last - run.first + 1)
    assert sum(loads) == sum(sizes)
    assert max(loads) - min(loads) <= max(sizes)


def test_bin_tree_stays_balanced_with_sorted_input():
    tree = BinTree()
    for i in range(4096):
        tree.add(Bin(i, i))
    assert [tree.take_tightest(1000).room for _ in range(2048)] == list(
        range(1000, 3048)
    )
    assert tree._root.height <= 1.45 * math.log2(2048)


def test_group_assignments_match_naive_packing(spark, either_route, many_ranges):
    rng = random.Random(1)
    rows = [(i, rng.randrange(120), rng.choice([3, 5, 8, 40])) for i in range(300)]
    rows += [(i, 500, 2) for i in range(300, 450)]
    rows += [(i, i, 1) for i in range(1000, 3500)]
    group_sizes = Counter()
    for _, group, size in rows:
        group_sizes[group] += size
    sorted_groups = sorted(group_sizes, key=lambda group: (-group_sizes[group], group))

    df = create_df(spark, "id int, site int, bytes int", rows)
    sharded_rows = assign_shards(df, "bytes", "site", ["id"], capacity=200).collect()
    expected = dict(
        zip(sorted_groups, naive_best_fit_decreasing(group_sizes.values(), 200))
    )
    assert Counter((row.site, row.shard) for row in sharded_rows) == Counter(
        (group, expected[group]) for _, group, _ in rows
    )
    assert_contiguous_slots(sharded_rows)
    assert all(row.slot == row.id - 300 for row in sharded_rows if row.site == 500)


def test_skewed_group_leaves_other_shards_balanced(spark):
    rows = [(i, "copy" if i % 3 == 0 else f"{i:04}") for i in range(900)]
    sharded_df = shard_documents(create_documents_df(spark, rows), shards=7)
    assert sorted(Counter(row.shard for row in sharded_df.collect()).values()) == [
        100
    ] * 6 + [300]


def test_edge_case_rows_are_preserved_and_get_unique_slots(odd_docs):
    sharded_df = shard_documents(odd_docs, shards=3)
    assert collect_row_counts(sharded_df.drop("shard", "slot")) == collect_row_counts(
        odd_docs.drop("shard", "slot")
    )
    rows = sharded_df.collect()
    assert_contiguous_slots(rows)
    assert len({(row.text, row.shard) for row in rows}) == len(
        {row[1] for row in EDGE_CASE_ROWS}
    )


def test_shards_are_written_in_slot_order(spark, tmp_path, many_ranges):
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, *((i, f"{i}") for i in range(200))]
    )
    sharded_df = shard_documents(docs_df, shards=3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = [
        (shard, row["slot"], row["text"])
        for shard in range(3)
        for file in sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    assert written_rows == sorted(sharded_df.select("shard", "slot", "text").collect())


def test_empty_input_yields_no_shards_and_invalid_limits_raise(no_docs):
    assert shard_documents(no_docs, shards=3).isEmpty()
    for invalid_limits in ({}, {"capacity": 5, "shards": 5}, {"shards": 0}):
        with pytest.raises(ValueError, match="either"):
            shard_documents(no_docs, **invalid_limits)


def test_shard_plan_balances_all_shards(spark, typical_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(typical_dir, "documents")
    }
    plan = shard_plan(spark, typical_dir).collect()
    assert sorted(row[:3] for row in plan) == [
        (doc_id, len(text) + 8, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    assert_contiguous_slots(plan)
    loads = [sum(row.size for row in plan if row.shard == shard) for shard in range(24)]
    assert max(loads) < 1.001 * min(loads)
    assert len({(texts[row.doc_id], row.shard) for row in plan}) == len(
        set(texts.values())
    )
