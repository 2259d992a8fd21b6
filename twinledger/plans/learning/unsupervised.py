"""Unsupervised record linkage for statistics events with a missing or changed serial or date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, exp, max_by, md5, struct, to_json

from twinledger.functions.columns import pack_columns, quoted
from twinledger.functions.dates import lenient_date
from twinledger.functions.verdicts import NULL_TEXT
from twinledger.model import MARGIN_PREFIX, MARGINS, SIDES, STATS_KEY
from twinledger.operators.alignment import other_columns
from twinledger.operators.linkage import fit_link_model
from twinledger.operators.presence import find_missing_rows
from twinledger.operators.sides import stack_sides
from twinledger.operators.skew import with_group_aggregates
from twinledger.plans.stats.rules import read_aligned_stats
from twinledger.runtime import materialize, resolve_output_folder
from twinledger.sources.csv_files import write_csv
from twinledger.sources.tables import literal_table

# Correlated columns, grouped so that the model does not double-count their evidence.
DEPENDENT_COLUMNS = (
    ("event_type", "category_count", "shop_visit"),
    ("current_shop_visit_count", "esn_run_no", "install_date"),
    ("rdf_sedi_ecsn", "rdf_sedi_ecsv"),
    ("event_date_prev", "ecsw"),
    ("event_date_next", "flight_dttm_next", "ecne"),
    ("engine_family", "engine_type", "engine_model"),
    ("aircraft_id", "customer", "operator_name", "fleet", "zone", "region", "country"),
    ("shift_cause_flag", "shift_cause"),
)

# Blocking rules. Each uses different columns, so an event missed by one may be found by another.
LINK_RULES = (
    ("org_key_column",),
    ("esn", "category_count"),
    ("esn", "rdf_sedi_ecsn"),
    ("event_date", "aircraft_id", "engine_position"),
    ("flight_dttm", "aircraft_id", "rdf_sedi_ecsn"),
    MARGINS,
)

_WEIGHT_SCHEMA = "column_name string, grouped_with string, agreement_weight double, disagreement_weight double"


def group_dependent_fields(column_names: Sequence[str]) -> list[list[str]]:
    """Group the dependent columns and the derived margins; other columns each get their own group."""
    derived_margins = [
        name
        for name in column_names
        if name.startswith(MARGIN_PREFIX) and name not in MARGINS
    ]
    group_key_by_column = {
        name: group[0]
        for group in (*DEPENDENT_COLUMNS, derived_margins)
        for name in group
    }
    groups = {}
    for name in column_names:
        groups.setdefault(group_key_by_column.get(name, name), []).append(name)
    return list(groups.values())


def link_events(
    missing_rows: DataFrame, blocking_rules: Sequence[Sequence[str]] = LINK_RULES
) -> tuple[DataFrame, DataFrame]:
    """Link each unmatched right event in the stacked input to its most likely left event.

    Return the links with a probability above 0.5, and the per-column weights. The new system
    records some events more than once, so a left event may have several links; ``is_primary``
    marks the one with the highest match weight, with ties broken by the closest date.
    """
    groups = group_dependent_fields(other_columns(missing_rows, ["side", *STATS_KEY]))
    fields = [name for group in groups for name in group]
    field_exprs = [
        f"nullif({name}, '{NULL_TEXT}') AS {name}" for name in map(quoted, fields)
    ]
    key_columns = sorted(set(STATS_KEY).union(*blocking_rules))
    records = missing_rows.selectExpr("side", *STATS_KEY, *field_exprs)
    records = records.select("side", *key_columns, pack_columns(fields).alias("fields"))
    records = materialize(records.distinct())
    candidates, model = fit_link_model(
        records, blocking_rules, [len(group) for group in groups]
    )

    left, right = (
        struct(*(col(f"{name}_{side}").alias(name) for name in (*STATS_KEY, "fields")))
        for side in SIDES
    )
    gap_days = date_diff(
        lenient_date("event_date_left"), lenient_date("event_date_right")
    )
    likely_matches = candidates.select(
        struct(model.log_odds().alias("weight"), -F.abs(gap_days)).alias("merit"),
        left.alias("left"),
        right.alias("right"),
        gap_days.alias("date_diff"),
    ).where("merit.weight > 0")

    best_left = F.max(struct("merit", "left", "date_diff")).alias("best")
    links = likely_matches.groupBy("right").agg(best_left).select("right", "best.*")
    links = links.withColumns({f"{side}_id": md5(to_json(side)) for side in SIDES})
    primary_id = max_by("right_id", struct("merit", "right_id")).alias("primary_id")
    scored_links = with_group_aggregates(links, ["left_id"], primary_id).select(
        *(
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for side in SIDES
            for name in STATS_KEY
        ),
        "date_diff",
        col("merit.weight").alias("match_weight"),
        (1 / (1 + exp(-col("merit.weight")))).alias("probability"),
        (col("right_id") == col("primary_id")).alias("is_primary"),
    )
    group_keys = [group[0] for group in groups for _ in group]
    weights = list(zip(fields, group_keys, model.agree, model.differ))
    return scored_links, literal_table(
        missing_rows.sparkSession, _WEIGHT_SCHEMA, weights
    )


def unlabelled_record_linkage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link the unmatched statistics events, write the learned column weights and return the links."""
    missing_rows = find_missing_rows(
        stack_sides(*read_aligned_stats(spark, data_dir)), STATS_KEY
    )
    links, weights = link_events(missing_rows)
    write_csv(weights, f"{resolve_output_folder(spark, output_dir, 'linkage')}/weights")
    return links
