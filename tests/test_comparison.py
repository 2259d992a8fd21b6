"""Tests that whole-row joins preserve all values and shuffle fewer bytes."""

from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import (
    BROADCAST_SETTING,
    counting_shuffles,
    create_df,
    collect_row_counts,
    setting,
)
from twinledger.operators.comparison import join_sides


def test_whole_row_join_preserves_all_values(spark, either_route):
    # Synthetic values, including control characters and invalid UTF-8 bytes.
    texts = [None, b"", b" ", b"a\x1fb", b"\x1e", "é\n".encode(), b"\xc3", b"\xa9"]
    rows = [(i // 3 or None, *pair) for i, pair in enumerate(product(texts, texts))]
    left_df = create_df(spark, "key int, a binary, b binary", rows)
    left_df = left_df.selectExpr("key", "string(a) AS a", "string(b) AS `b.c`")
    right_df, results = left_df.where("key > 4"), []
    for whole in (False, True):
        joined_df = join_sides(
            left_df, right_df, ["key"], ["a", "b.c"], "left", whole=whole
        )
        hex_df = joined_df.select(*(F.hex(f"`{name}`") for name in joined_df.columns))
        results.append((joined_df.dtypes, collect_row_counts(hex_df)))
    assert results[0] == results[1]


def test_whole_row_join_shuffles_fewer_bytes_for_short_strings(spark):
    value_cols = {
        f"value_{i}": (F.hash("id", lit(i)) % 500).cast("string") for i in range(40)
    }
    df = spark.range(5_000).withColumns(value_cols)
    shuffle_bytes = []
    for whole in (False, True):
        with setting(spark, BROADCAST_SETTING, "-1"), counting_shuffles(
            spark
        ) as shuffle_metrics:
            joined_df = join_sides(
                df, df, ["id"], list(value_cols), "left", whole=whole
            )
            assert joined_df.toArrow().num_rows == 5_000
        shuffle_bytes.append(shuffle_metrics["bytes"])
    assert shuffle_bytes[1] < 0.75 * shuffle_bytes[0]
