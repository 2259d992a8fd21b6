"""Dry-run validation of job configurations, without reading any rows from the extracts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    concat,
    create_map,
    format_string,
    from_json,
    get,
    lit,
    map_keys,
    md5,
    struct,
    try_element_at,
    when,
)

from twinledger.functions.columns import string_array_literal
from twinledger.model import SIDES, STATS_REQUIRED, WASH_COLUMNS
from twinledger.plans.jobs.config import (
    COMMON_SETTINGS,
    PRESENCE_MODULE,
    VALUE_MODULE,
    VALUE_SETTINGS,
)
from twinledger.sources.tables import read_extracts, read_table

_SETTINGS_SCHEMA = (
    "module string, input struct<left: string, right: string>, "
    "output struct<output_path: string>, parameters array<string>, "
    "difference_calculation_parameters array<string>, separate_store string"
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def validate_configs(
    configs: DataFrame, table_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return a ``verdict`` per configuration, with the cause of its first error as ``detail``.

    ``table_columns`` maps each known table to its columns. ``unknown_module`` is only a warning:
    it reports an unrecognized module name that would silently run the value job.
    """
    settings = col("settings")
    module = settings["module"]
    input_tables = [settings["input"][side] for side in SIDES]
    catalog = create_map(
        *(
            expr
            for table, columns in table_columns.items()
            for expr in (lit(table), string_array_literal(columns))
        )
    )
    required_columns = when(
        module == PRESENCE_MODULE, string_array_literal(WASH_COLUMNS)
    ).otherwise(concat(string_array_literal(STATS_REQUIRED), settings["parameters"]))
    shared_columns = array_intersect(
        *(try_element_at(catalog, table) for table in input_tables)
    )

    checks = [
        ("missing_setting", _first_missing_setting(COMMON_SETTINGS)),
        (
            "missing_setting",
            when(module != PRESENCE_MODULE, _first_missing_setting(VALUE_SETTINGS)),
        ),
        (
            "unknown_table",
            get(array_except(array(*input_tables), map_keys(catalog)), 0),
        ),
        ("missing_column", get(array_except(required_columns, shared_columns), 0)),
    ]
    is_object = _is_json_object(col("config_json"))
    unknown_module = when(
        is_object & ~module.isin(PRESENCE_MODULE, VALUE_MODULE), module
    )
    result = when(~is_object, _validation_result("bad_json"))
    for status, detail in checks:
        result = result.when(detail.isNotNull(), _validation_result(status, detail))
    return (
        configs.withColumn(
            "settings", from_json("config_json", _SETTINGS_SCHEMA, _STRICT_JSON)
        )
        .withColumn("finding", result.otherwise(_validation_result("ok")))
        .select("config_id", "finding.*", unknown_module.alias("unknown_module"))
    )


def config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored configuration against the columns of the four extracts."""
    table_columns = {
        table: df.columns for table, df in read_extracts(spark, data_dir).items()
    }
    return validate_configs(read_table(spark, data_dir, "run_configs"), table_columns)


def _is_json_object(text: Column) -> Column:
    """Return true if ``text`` is exactly one JSON object.

    Spark ignores anything after the first value, so a sentinel is appended to detect trailing text.
    """
    sentinel = md5(text)
    parsed = from_json(
        format_string('[%s,"%s"]', text, sentinel), "array<string>", _STRICT_JSON
    )
    return text.rlike(r"\A\s*\{") & get(parsed, 1).eqNullSafe(sentinel)


def _first_missing_setting(names: Sequence[str]) -> Column:
    return coalesce(*(when(col(f"settings.{name}").isNull(), name) for name in names))


def _validation_result(status: str, detail: Column | None = None) -> Column:
    return struct(
        lit(status).alias("verdict"), lit(detail).cast("string").alias("detail")
    )
