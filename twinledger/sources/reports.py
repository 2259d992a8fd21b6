"""Job reports and their CSV output."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame

from twinledger.errors import ConfigError
from twinledger.runtime import materialize, run_concurrently
from twinledger.sources.csv_files import write_csv
from twinledger.sources.folders import Folder

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A job's ``summary`` and its result ``tables``, keyed by name.

    ``split_by`` optionally maps a table name to the column used to partition its output.
    """

    summary: DataFrame
    tables: Mapping[str, DataFrame]
    split_by: Mapping[str, str] = field(default_factory=dict)

    def write(
        self, folder: str, folder_names: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Write each table to a CSV folder, overwriting existing output, and return the summary.

        Any existing summary is truncated first and the new one is written last, so a non-empty
        summary is always consistent with the tables. ``folder_names`` is the mapping returned by
        ``resolve_folder_names``.
        """
        outputs = [*self.tables, "summary"]
        paths = {
            name: f"{folder}/{(folder_names or {}).get(name, name)}" for name in outputs
        }
        spark = self.summary.sparkSession
        if Folder(spark, paths["summary"]).names():
            write_csv(self.summary.limit(0), paths["summary"])
        writes = [
            partial(write_csv, df, paths[name], split_by=self.split_by.get(name))
            for name, df in self.tables.items()
        ]
        summary, *_ = run_concurrently(
            spark, partial(materialize, self.summary), *writes
        )
        write_csv(summary, paths["summary"])
        _log.info("wrote %s and the summary to %s", ", ".join(self.tables), folder)
        return summary


def resolve_folder_names(
    outputs: Sequence[str], overrides: Mapping[str, str]
) -> dict[str, str]:
    """Map each output to an escaped folder name, using its own name unless overridden.

    Raises ``ConfigError`` if a name is empty or two names collide.
    """
    for unknown_output in overrides.keys() - set(outputs):
        _log.warning(
            "there is no output %s; the outputs are %s",
            unknown_output,
            ", ".join(outputs),
        )
    folder_names, output_by_folder = {}, {}
    for output in outputs:
        name = folder_names[output] = escaped(overrides.get(output, output))
        if not name:
            raise ConfigError(f"the output {output} has an empty name")
        # Some file systems are case-insensitive.
        if (
            existing_output := output_by_folder.setdefault(name.lower(), output)
        ) != output:
            raise ConfigError(
                f"the outputs {existing_output} and {output} share the name {name!r}"
            )
    return folder_names


def escaped(name: str) -> str:
    """Percent-encode a name as one path segment, preventing path traversal and glob expansion."""
    return name.replace(".", "%2E") if name in (".", "..") else quote(name, safe=" ")
