"""Tests for benchmark contamination detection and removal. All questions are synthetic."""

from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_row_counts
from twinledger.llm import decontamination
from twinledger.llm.decontamination import decontaminate, detect_contamination
from twinledger.llm.queries import benchmark_leaks

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the market every morning, and {1} rides {4} {5} to the harbour. "
    "How much farther than {2} does {6} travel if {7} makes the trip twice?"
)
ORIGINAL = QUESTION_TEMPLATE.format("Ann", "Bob", "Ann", 3, 12, "km", "Bob", "he")
VARIANT = QUESTION_TEMPLATE.format(
    "Zoë Li", "Eva", "Zoë Li", 4.5, "twenty five", "miles", "Eva", "she"
)
PASSAGE = prose(100, "passage")
BENCHMARK = [
    (1, ORIGINAL),
    (2, PASSAGE),
    (7, PASSAGE),
    (3, "Which river flows through the capital?"),
    (4, "1 2 3 4 5 6 7 8 9 10"),
    (5, "春眠不觉晓处处闻啼鸟夜来风雨声"),
    (6, "Yes."),
    (8, ""),
    (None, None),
]
CASES = {
    ORIGINAL: (1, "verbatim"),
    ORIGINAL.upper().replace(" ", " \n").replace(",", ";"): (1, "verbatim"),
    VARIANT: (1, "template"),
    QUESTION_TEMPLATE.format("Bob", "Ann", "Bob", 9, 9, "m", "Ann", "she"): (
        1,
        "template",
    ),
    # Same template, but the slot substitutions are inconsistent with the original.
    QUESTION_TEMPLATE.format("Kim", "Eva", "Lou", 4, 5, "miles", "Max", "she"): (
        None,
        None,
    ),
    QUESTION_TEMPLATE.format("Kim", "Kim", "Kim", 4, 5, "miles", "Kim", "she"): (
        None,
        None,
    ),
    " ".join(PASSAGE.split()[40:53]): (2, "verbatim"),
    " ".join(PASSAGE.split()[40:52]): (None, None),
    " ".join(reversed(PASSAGE.split())): (None, None),
    "which river flows through the capital": (3, "verbatim"),
    "which river flows through the valley": (None, None),
    "1, 2, 3, 4, 5, 6, 7, 8, 9, 10": (4, "verbatim"),
    "11 12 13 14 15 16 17 18 19 20": (None, None),
    "他说春眠不觉晓，处处闻啼鸟。夜来风雨声吗": (5, "verbatim"),
    "Yes.": (None, None),
}


@pytest.mark.parametrize("filter_bits", [2**27, 64])
def test_detects_verbatim_and_consistent_template_matches(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    texts = [f"{prose(30, n)} {case} {prose(30, -n)}" for n, case in enumerate(CASES)]
    result_df = detect_contamination(
        create_documents_df(spark, enumerate(texts)),
        create_df(spark, BENCHMARK_SCHEMA, BENCHMARK),
    )
    rows = sorted(result_df.collect())
    assert [(row.item_id, row.match) for row in rows] == list(CASES.values())
    assert all(
        row.contaminated == row.n_items == (row.match is not None) for row in rows
    )


def test_detects_variants_with_boundary_slots_adjacent_to_names_or_numbers(spark):
    story_template = "{} lent the old ladder to {} and never saw it again, so why does {} still trust {}?"
    race_template = "{0} runners start the race and the {1} one gives up, so how many finish out of {0}?"
    items = [
        (1, story_template.format("Ann", "Bob", "Ann", "Bob")),
        (2, race_template.format(12, "3rd")),
    ]
    cases = {
        f"Maths Homework\n{story_template.format('Zoë Li', 'Eva', 'Zoë Li', 'Eva')} Hint: ask.": 1,
        f"Problem 7. {race_template.format(40, '2nd')} 8. Next problem": 2,
        f"Exercise: {story_template.format('Kim', 'Eva', 'Lou', 'Eva')}": None,
        f"{story_template.format('Kim', 'Eva', 'Kim', 'Max')} Hint: ask.": None,
    }
    result_df = detect_contamination(
        create_documents_df(spark, enumerate(cases)),
        create_df(spark, BENCHMARK_SCHEMA, items),
    )
    assert [row.item_id for row in sorted(result_df.collect())] == list(cases.values())


def test_slot_dense_spans_count_towards_coverage_and_consistency(spark):
    template = "{} has {}, {} has {} and {} has {}. How much do they have together?"
    item = template.format("Tom", "5 dollars", "Ann", "7 dollars", "Bob", "9 dollars")
    variant = template.format("Max", "2 euros", "Eva", "4 euros", "Kim", "6 euros")
    cases = {
        variant: (1.0, "template"),
        f"{prose(30, 1)} {variant} {prose(30, 2)}": (1.0, "template"),
        item: (1.0, "verbatim"),
        variant.replace("Max", "Eva"): (None, None),
        variant.replace("How much do they have together?", "They go home."): (
            None,
            None,
        ),
    }
    docs = create_documents_df(spark, enumerate(cases))
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(None, item)])
    rows = sorted(detect_contamination(docs, benchmark_df).collect())
    assert [(row.coverage, row.match) for row in rows] == list(cases.values())
    assert sorted(
        row.doc_id for row in decontaminate(docs, benchmark_df).collect()
    ) == [3, 4]


def test_item_without_anchor_matches_on_full_template(spark):
    template = "{}: {}, {}: {}, {}: {}, {}: {}. Who {}?"
    items = [
        (
            1,
            template.format(
                "Tom", "5 km", "Ann", "7 km", "Bob", "9 km", "Tom", "3 km", "won"
            ),
        ),
        (2, "Now convert 5 km 300 m."),
    ]
    variant = template.format(
        "Max", "2 m", "Eva", "4 m", "Kim", "6 m", "Max", "8 m", "won"
    )
    cases = {
        f"{prose(30, 1)} {variant}": 1,
        variant.replace("won", "lost"): None,
        variant.replace("Max", "Lou", 1): None,
        "Now convert 6 feet 2 inches, please.": 2,
        "She is 6 feet 2 inches tall.": None,
    }
    result_df = detect_contamination(
        create_documents_df(spark, enumerate(cases)),
        create_df(spark, BENCHMARK_SCHEMA, items),
    )
    assert [row.item_id for row in sorted(result_df.collect())] == list(cases.values())


def test_detects_matches_at_end_of_long_text_but_not_across_documents(spark):
    rows = [(1, f"{prose(80_000, 1)} {PASSAGE[:300]} {ORIGINAL}")]
    rows += [(2, "which river flows"), (3, "through the capital")]
    result_df = detect_contamination(
        create_documents_df(spark, rows).coalesce(1),
        create_df(spark, BENCHMARK_SCHEMA, BENCHMARK),
    )
    assert result_df.where("contaminated").collect() == [
        (1, True, 2, 1, 1.0, "verbatim")
    ]


def test_shared_instruction_is_aligned_once(spark, monkeypatch):
    captured_hits = []
    original_align = decontamination._alignments
    monkeypatch.setattr(
        decontamination,
        "_alignments",
        lambda hits, rule: captured_hits.append(hits) or original_align(hits, rule),
    )
    instruction = prose(20, "instruction")
    items = [(n, f"{instruction} {'q' * n} {prose(30, n)}") for n in range(1, 41)]
    rows = [(n, f"{prose(n % 9, -n)} {instruction} end") for n in range(200)]
    docs = create_documents_df(spark, [*rows, (200, items[16][1])])
    result_df = detect_contamination(
        docs, create_df(spark, BENCHMARK_SCHEMA, items)
    ).select("n_items", "item_id", "coverage")
    assert collect_row_counts(result_df) == {(40, 1, 20 / 51): 200, (40, 17, 1.0): 1}
    assert captured_hits[0].select("trace").distinct().count() == 2


def test_edge_case_rows_are_checked_independently(spark, odd_docs, either_route):
    leaked_texts = [prose(40, "twice"), prose(30, "two texts"), prose(30, "no id")]
    benchmark_df = with_conflicting_columns(
        create_df(spark, BENCHMARK_SCHEMA, [(None, text) for text in leaked_texts])
    )
    expected = {
        row: count
        for row, count in collect_row_counts(odd_docs).items()
        if row[1] not in leaked_texts
    }
    assert collect_row_counts(decontaminate(odd_docs, benchmark_df)) == expected
    flags_df = detect_contamination(odd_docs, benchmark_df).select(
        "doc_id", "contaminated"
    )
    assert collect_row_counts(flags_df) == Counter(
        (row[0], row[1] in leaked_texts) for row in EDGE_CASE_ROWS
    )


def test_empty_benchmark_or_corpus_yields_no_contamination(spark, odd_docs, no_docs):
    assert collect_row_counts(
        decontaminate(odd_docs, create_df(spark, BENCHMARK_SCHEMA, []))
    ) == collect_row_counts(odd_docs)
    assert (
        detect_contamination(
            no_docs, create_df(spark, BENCHMARK_SCHEMA, BENCHMARK)
        ).collect()
        == []
    )


def test_corpus_contamination_matches_substring_search(spark, typical_dir):
    items = [row["text"].lower() for row in read_table_rows(typical_dir, "benchmark")]
    texts = {
        row["doc_id"]: row["text"].lower()
        for row in read_table_rows(typical_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    result_df = benchmark_leaks(spark, typical_dir).select("doc_id", "contaminated")
    assert sorted(result_df.collect()) == sorted(expected.items())
    assert sum(expected.values()) > 10
