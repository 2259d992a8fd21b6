"""Small test corpora. All words, names, numbers and credentials in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """
    carried row size group order Shard slot rank tokens draw gaps rate copies target source_size
    weight members score verdict fingerprint hash id digest signature component_id kept of a.b
""".split()


def words(
    count: int, seed: object, syllables: str = "ba do ki lu me no pa ri su te"
) -> list[str]:
    """Generate ``count`` random words of two to four syllables."""
    rng = random.Random(str(seed))
    choices = syllables.split()
    return ["".join(rng.choices(choices, k=rng.randint(2, 4))) for _ in range(count)]


def prose(count: int, seed: object) -> str:
    """Generate a string of ``count`` space-separated random words."""
    return " ".join(words(count, seed))


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\r\n\x0b\x0c", "en", "a"),
    (4, "one", "en", ""),
    (5, "😀 é́ \x00 中文 \xa0 İß", None, "é"),
    (6, prose(60_000, "long"), "en", "b"),
    (7, "x" * 300_000, "en", "b"),
    (8, prose(40, "twice"), "en", "a"),
    (8, prose(40, "twice"), "en", "a"),
    (9, prose(40, "twice"), "de", None),
    (10, prose(30, "one id"), "en", "a"),
    (10, prose(30, "two texts"), "en", "b"),
    (None, prose(30, "no id"), "en", "a"),
    (None, None, None, None),
    (-(2**62), "12 345 !!", "en", "a"),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame, using defaults where rows omit ``lang`` or ``source``."""
    defaults = (None, None, "en", "web")
    return create_df(spark, SCHEMA, [(*row, *defaults[len(row) :]) for row in rows])


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add extra columns to check that operators handle column name collisions."""
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table into a list of dicts without using Spark."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
