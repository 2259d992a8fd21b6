"""Tests for learned models on held-out rows and columns, and for the match key search."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import col, concat, explode, lit, when, xxhash64

from tests.awkward import write_rows
from tests.support import (
    assert_same_rows,
    connect,
    read_csv_rows,
    fetch,
    create_df,
    collect_row_counts,
    parse_date_or_none,
)
from twinledger.model import STATS_KEY, UNIDENTIFIED_ESN
from twinledger.operators.alignment import other_columns
from twinledger.operators.linkage import generate_candidate_pairs
from twinledger.operators.sides import stack_sides
from twinledger.plans.learning.supervised import (
    learned_pair_matcher,
    missing_risk_model,
)
from twinledger.plans.learning.unsupervised import (
    link_events,
    unlabelled_record_linkage,
)
from twinledger.plans.plain_sql import with_definitions
from twinledger.plans.stats.keys import match_key_search
from twinledger.plans.stats.rules import read_aligned_stats


def is_before_cutoff(raw_date):
    return parse_date_or_none(raw_date) is not None and raw_date < "2022"


def test_matcher_accuracy_meets_majority_vote_baseline(spark, typical_dir):
    votes, test_pairs = Counter(), {}
    reviews_sql = "SELECT review_id, left_date, right_date, left_source, same_wash FROM pair_reviews"
    for review_id, left_date, right_date, source, label in fetch(
        typical_dir, reviews_sql
    ):
        dates = parse_date_or_none(left_date), parse_date_or_none(right_date)
        features = (dates[1] - dates[0] if all(dates) else None, source)
        if not is_before_cutoff(left_date):
            test_pairs[review_id] = features, label
        elif label is not None:
            votes[features] += 1 if label else -1

    predictions = {
        row.review_id: row for row in learned_pair_matcher(spark, typical_dir).collect()
    }
    assert predictions.keys() == test_pairs.keys()
    held_out = [
        (review_id, features, label)
        for review_id, (features, label) in test_pairs.items()
        if label is not None
    ]
    accuracy = mean(
        predictions[review_id].predicted == label for review_id, _, label in held_out
    )
    assert (
        accuracy
        >= mean((votes[features] > 0) == label for _, features, label in held_out)
        - 0.01
    )


def test_holdout_labels_do_not_leak_into_matcher(spark, awkward_dir, tmp_path):
    flip_label_expr = (
        "if(left_date LIKE '2022-%', NOT same_wash, same_wash) AS same_wash"
    )
    with connect(awkward_dir) as connection:
        pairs = connection.sql(
            f"SELECT * REPLACE ({flip_label_expr}) FROM pair_reviews"
        )
        pairs.write_parquet(str(tmp_path / "pair_reviews.parquet"))
    predictions = learned_pair_matcher(spark, awkward_dir).collect()
    assert all(0 < row.probability < 1 for row in predictions)
    assert_same_rows(learned_pair_matcher(spark, str(tmp_path)).collect(), predictions)


@pytest.mark.parametrize(
    ("labels", "share"), [([], 0.5), ([True, None], 1.0), ([False], 0.0)]
)
def test_matcher_falls_back_to_prior_without_both_classes(
    spark, schemas, tmp_path, labels, share
):
    rows = [{"left_date": "2020-01-01", "same_wash": label} for label in labels] + [{}]
    reviews = [row | {"review_id": review_id} for review_id, row in enumerate(rows)]
    write_rows(tmp_path, "pair_reviews", reviews, schemas["pair_reviews"])
    predictions_df = learned_pair_matcher(spark, str(tmp_path))
    assert predictions_df.collect() == [(len(labels), share, share >= 0.5)]


def test_risk_model_meets_per_source_missing_rate_baseline(spark, any_dir):
    right_keys = set(fetch(any_dir, "SELECT esn, wash_date FROM wash_right"))
    train_labels, test_rows = defaultdict(list), []
    identified_sql = (
        f"SELECT DISTINCT * FROM wash_left WHERE esn <> '{UNIDENTIFIED_ESN}'"
    )
    for row in fetch(any_dir, identified_sql):
        if is_before_cutoff(row[1]):
            train_labels[row[3]].append(row[:2] not in right_keys)
        elif parse_date_or_none(row[1]):
            test_rows.append((*row, row[:2] not in right_keys))
    rates = {
        source: (sum(labels) + 1) / (len(labels) + 2)
        for source, labels in train_labels.items()
    }

    predictions = missing_risk_model(spark, any_dir).collect()
    assert Counter(row[:-1] for row in predictions) == Counter(test_rows)
    assert all(0 < row.risk < 1 for row in predictions)

    def log_loss(predict):
        return -sum(
            math.log(predict(row) if row.missing else 1 - predict(row))
            for row in predictions
        )

    if len(predictions) >= 5_000:
        baseline_loss = log_loss(lambda row: rates.get(row.source_type, 0.5))
        assert log_loss(lambda row: row.risk) <= 1.01 * baseline_loss


def test_holdout_labels_do_not_leak_into_risk_model(spark, awkward_dir, tmp_path):
    with connect(awkward_dir) as connection:
        connection.sql("FROM wash_left").write_parquet(
            str(tmp_path / "wash_left.parquet")
        )
        filtered_right = connection.sql(
            "FROM wash_right WHERE wash_date NOT LIKE '2022-%'"
        )
        filtered_right.write_parquet(str(tmp_path / "wash_right.parquet"))
    before_df, after_df = (
        missing_risk_model(spark, str(path)) for path in (awkward_dir, tmp_path)
    )
    assert after_df.where("missing").count() > before_df.where("missing").count()
    assert_same_rows(
        after_df.drop("missing").collect(), before_df.drop("missing").collect()
    )


def test_links_events_with_masked_keys(spark, typical_dir):
    # Synthetic data: copy each event, mask its date and corrupt 20% of its other values.
    # The two serials differ and serve only as ground truth for the test.
    events_df = read_aligned_stats(spark, typical_dir)[0].where(
        "length(org_key_column) > 4"
    )
    events_df = events_df.dropDuplicates(["org_key_column"]).checkpoint()
    left_df = events_df.withColumn("esn", concat(lit("L"), "org_key_column"))
    overrides = {"esn": concat(lit("R"), "org_key_column"), "event_date": lit("lost")}
    for name in other_columns(events_df, STATS_KEY):
        noise = xxhash64("org_key_column", lit(name))
        overrides[name] = when(noise % 5 == 0, noise.cast("string")).otherwise(
            col(name)
        )

    links_df, weights = link_events(
        stack_sides(left_df, events_df.withColumns(overrides))
    )
    is_correct = [row.left_esn[1:] == row.right_esn[1:] for row in links_df.collect()]
    assert mean(is_correct) > 0.99
    assert sum(is_correct) > 0.9 * events_df.count()
    weights = dict(weights.select("column_name", "agreement_weight").collect())
    assert weights["org_key_column"] > weights["engine_position"] > 0


def test_links_events_duplicated_on_both_sides(spark, typical_dir):
    # Synthetic data: each event has two left versions and two date-shifted right records.
    events_df = read_aligned_stats(spark, typical_dir)[0].where(
        "length(org_key_column) > 4"
    )
    events_df = events_df.dropDuplicates(["org_key_column"]).withColumn(
        "esn", col("org_key_column")
    )
    events_df = events_df.limit(200).checkpoint()
    left_df = events_df.withColumn("ecsw", explode(lit(["1", "2"])))
    right_df = events_df.withColumn(
        "event_date", explode(lit(["2030-01-01", "2030-01-02"]))
    )
    links_df, _ = link_events(stack_sides(left_df, right_df))
    assert links_df.where("left_esn = right_esn").count() == 400


def test_refining_oversized_block_keeps_candidates_for_every_record(spark):
    rows = [
        (side, "common", [str(n), "x"]) for side in ("left", "right") for n in range(50)
    ]
    rows.append(("right", "common", ["unlike all", "x"]))
    records_df = create_df(
        spark, "side string, number string, fields array<string>", rows
    )
    pairs_df = generate_candidate_pairs(records_df, [["number"]]).selectExpr(
        "fields_left[0]", "fields_right[0]"
    )
    expected = [
        (str(n), candidate) for n in range(50) for candidate in (str(n), "unlike all")
    ]
    assert collect_row_counts(pairs_df) == Counter(expected)


def test_finds_true_match_in_oversized_block_despite_rare_value_collision(spark):
    # Synthetic data: events 0 and 1 agree with their true matches only on frequent values.
    # Event 0 shares its tag with an unrelated event, and event 1 with a partially similar one.
    rng = random.Random(1)
    flags = [rng.choices("01", k=30) for _ in range(100)]
    similar_flags = [str(1 - int(flag)) for flag in flags[1][:4]] + flags[1][4:]
    tags = {0: "99", 1: "similar"}
    rows = [("left", "similar", "2020-01-01", "one", "similar", *similar_flags)]
    for n, values in enumerate(flags):
        rows.append(("left", str(n), "2020-01-01", "one", str(n), *values))
        rows.append(
            ("right", str(n), "2020-01-02", "one", tags.get(n, str(n)), *values)
        )
    columns = ["side", *STATS_KEY, "fleet", "tag", *(f"flag_{i}" for i in range(30))]
    events_df = create_df(spark, ", ".join(f"{name} string" for name in columns), rows)
    links_df, _ = link_events(events_df, [["fleet"]])
    right_to_left = dict(links_df.select("right_esn", "left_esn").collect())
    assert right_to_left == {str(n): str(n) for n in range(100)}


def test_links_missing_events_with_same_record_number(spark, typical_dir, tmp_path):
    links = unlabelled_record_linkage(spark, typical_dir, str(tmp_path)).collect()
    same_record_sql = """
        SELECT l.esn, l.event_date, r.esn AS right_esn, r.event_date AS right_date
        FROM lost_events l JOIN lost_events r USING (org_key_column)
        WHERE l.side = 'left' AND r.side = 'right' AND org_key_column <> 'NULL'
    """
    expected = set(fetch(typical_dir, with_definitions(same_record_sql)))
    assert len(expected & {link[:4] for link in links}) > 0.95 * len(expected) > 50
    assert len(links) < 1.2 * len(expected)
    weighted_columns = [
        row["column_name"] for row in read_csv_rows(tmp_path / "weights")
    ]
    assert sorted(weighted_columns) == sorted(
        other_columns(read_aligned_stats(spark, typical_dir)[0], STATS_KEY)
    )


def test_each_linked_left_event_has_a_primary_link(spark, any_dir):
    links = unlabelled_record_linkage(spark, any_dir).collect()
    assert all(0.5 < link.probability <= 1 for link in links)
    assert {link[:2] for link in links if link.is_primary} == {
        link[:2] for link in links
    }


def test_key_search_matches_naive_greedy_search(spark, any_dir):
    dfs = read_aligned_stats(spark, any_dir)
    columns = dfs[0].columns
    tables = [[row.asDict() for row in df.collect()] for df in dfs]

    def score_key(key):
        left, right = (
            Counter(tuple(map(row.get, key)) for row in rows) for rows in tables
        )
        return sum(
            left[value] == right[value] == 1 and None not in value for value in left
        )

    key, expected, improved = ["esn"], Counter(), True
    while improved:
        scores = {name: score_key([*key, name]) for name in columns if name not in key}
        best_column = max(scores, key=scores.get)
        improved = scores[best_column] > score_key(key)
        expected.update(
            (len(key), c, scores[c], improved and c == best_column) for c in scores
        )
        key.append(best_column)
    assert collect_row_counts(match_key_search(spark, any_dir)) == expected
