"""Align the schemas of two extracts before comparing them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from twinledger.errors import InputError
from twinledger.functions.columns import quoted
from twinledger.model import INDEX_COLUMNS, SIDES


def require_columns(left: DataFrame, right: DataFrame, required: Sequence[str]) -> None:
    """Raise ``InputError`` listing any required columns missing on either side (case-sensitive)."""
    require_column_names(left.columns, right.columns, required)


def require_column_names(
    left: Sequence[str], right: Sequence[str], required: Sequence[str]
) -> None:
    """Run the ``require_columns`` check on inputs for which only the column names are known."""
    errors = []
    for side, names in zip(SIDES, (left, right)):
        missing = [name for name in dict.fromkeys(required) if name not in names]
        if missing:
            errors.append(f"the {side} input lacks {', '.join(missing)}")
    if errors:
        raise InputError("required columns are missing: " + "; ".join(errors))


class ColumnAliases:
    """Generated aliases that keep the columns of two extracts from colliding with internal columns.

    The ``known_columns`` keep their names.
    """

    def __init__(
        self, left: DataFrame, right: DataFrame, known_columns: Sequence[str]
    ) -> None:
        names = dict.fromkeys(
            [*other_columns(left, known_columns), *other_columns(right, known_columns)]
        )
        self._stand_ins = {name: f"column_{index}" for index, name in enumerate(names)}
        self._names = {alias: name for name, alias in self._stand_ins.items()}

    def real_name(self, alias: str) -> str:
        """Return the original column name for an alias."""
        return self._names.get(alias, alias)

    def apply(self, extract: DataFrame) -> DataFrame:
        """Rename the columns of an extract to their aliases."""
        return extract.toDF(
            *(self._stand_ins.get(name, name) for name in extract.columns)
        )

    def restore(self, aliased_df: DataFrame, extract: DataFrame) -> DataFrame:
        """Select the extract's columns from ``aliased_df`` and restore their original names."""
        return select_columns(aliased_df, self.apply(extract).columns).toDF(
            *extract.columns
        )


def common_columns(
    left: DataFrame, right: DataFrame, keep: Sequence[str] = ()
) -> list[str]:
    """Return the shared columns in left order, excluding row index columns unless in ``keep``."""
    shared = set(right.columns) - (set(INDEX_COLUMNS) - set(keep))
    return [name for name in left.columns if name in shared]


def other_columns(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    """Return the column names that are not in ``excluded``."""
    return [name for name in df.columns if name not in excluded]


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by their literal names."""
    return df.selectExpr(*map(quoted, names))


def select_with_side_suffix(
    df: DataFrame, keys: Sequence[str], names: Sequence[str], side: str
) -> DataFrame:
    """Select the key columns, plus the given columns renamed to ``<name>_<side>``."""
    alias_exprs = [f"{quoted(name)} AS {quoted(f'{name}_{side}')}" for name in names]
    return df.selectExpr(*map(quoted, keys), *alias_exprs)
