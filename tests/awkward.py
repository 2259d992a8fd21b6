"""Small test tables that concentrate every kind of edge case on a few engines.

All data is synthetic, and much of it is deliberately malformed.
"""

import csv
import io
import json
import random
import re
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLES
from twinledger.model import MARGINS, SIDES, WASH_COLUMNS
from twinledger.sources.delivered import STATS_FILE_REQUIRED

Row = dict[str, object]

EXTRA_COLUMNS = (
    "event_type",
    "engine_family",
    "ecsw",
    "operator_name",
    "region",
    "shift_cause",
)
SERIALS = ["1", "2", "3", "4", "5", "6", "7", "8", "99999999"]
EDGE_CASE_SERIALS = [
    None,
    "",
    " 1",
    "001",
    "1.0",
    "1.0.0",
    "0",
    "NULL",
    "é",
    "𝟙",
    "9" * 19,
]
EDGE_CASE_SERIALS += ["#1", '1,"2', "\ufb01"]
EDGE_CASE_DATES = [
    None,
    "",
    "NULL",
    "2021-02-30",
    "0000-00-00",
    "1500-03-01",
    "9999-12-31",
    "12/30/2021",
    "2021-12-30 08:15:00",
    "2021-12-30\n",
    " 2021-12-30",
    "2021-12-3 ",
    "2022-1-2",
]
TYPES = ["RINSE"] * 8 + ["LATHER"] * 3 + ["rinse", "RINSE ", "", None]
SOURCES = ["TELEMETRY"] * 4 + ["RIG", "PORTAL", "", None]
FAMILIES = ["KV20"] * 6 + [
    "KV20-3K",
    "KV20 - 2",
    "QX7",
    "-3K",
    "QX7\xa0",
    "QX7–5",
    "",
    None,
]
NUMBERS = [
    "100",
    "101",
    "99",
    "101.0000001",
    "-100",
    "-101",
    "43.3",
    "43.30",
    "4.33e1",
    " 43.3 ",
]
NUMBERS += [
    "0",
    "-0",
    "0.0",
    ".5",
    "5.",
    "+5",
    "0.0000005",
    "-0.0000015",
    "1e-400",
    "4.33E1",
]
INVALID_NUMBERS = [
    None,
    None,
    "",
    "NULL",
    "null",
    "NaN",
    "Infinity",
    "1e999",
    "n/a",
    " N/A",
    "1,5",
]
INVALID_NUMBERS += ["5d", "0x10", "5\n", "\t5", "٣"]
TEXTS = [
    "North",
    "north ",
    "NORTH",
    "É",
    "é",
    'say "hi", ok',
    "a\\b",
    "two\nlines",
    "#1",
    "😀",
    '"',
]
TEXTS += ["cr\rhere", "both\r\nends", "NULL", "", " ", None]


class EdgeCaseTableGenerator:
    """Generates random tables from a seed, using the ``schemas`` of the real tables."""

    def __init__(self, schemas: dict[str, pa.Schema], seed: int) -> None:
        self._schemas = schemas
        self._random = random.Random(seed)

    def write(self, folder: Path) -> None:
        """Write one Parquet file per table."""
        tables = {
            "wash_left": self._washes("left"),
            "wash_right": self._washes("right"),
            **dict(zip(("stats_left", "stats_right"), self._stats())),
            "export_files": self._files(),
            "run_configs": _build_config_rows(),
            "wash_feed": self._with_copies([self._message(i) for i in range(300)]),
            "stats_fixes": self._with_copies([self._fix(i) for i in range(120)]),
            "pair_reviews": [self._labelled_pair(i) for i in range(80)],
        }
        for name, rows in tables.items():
            self._random.shuffle(rows)
            write_rows(folder, name, rows, self._schemas[name])

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _serial(self) -> str | None:
        return self._random.choice(EDGE_CASE_SERIALS if self._chance(0.15) else SERIALS)

    def _date(self, span: int) -> str | None:
        """Return a date within ``span`` days of a year boundary, or occasionally an edge case."""
        if self._chance(0.15):
            return self._random.choice(EDGE_CASE_DATES)
        return str(date(2022, 1, 1) + timedelta(self._random.randint(-span, span)))

    def _instant(self) -> datetime:
        """Return a coarse-grained timestamp so that ties and exact deadline matches occur."""
        return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(
            hours=21 * self._random.randrange(30)
        )

    def _with_copies(self, rows: list[Row]) -> list[Row]:
        return rows + self._random.choices(rows, k=len(rows) // 8)

    def _wash(self, span: int = 90) -> Row:
        codes = (self._random.choice(values) for values in (TYPES, SOURCES, FAMILIES))
        return dict(zip(WASH_COLUMNS, (self._serial(), self._date(span), *codes)))

    def _washes(self, side: str) -> list[Row]:
        rows = [self._wash() for _ in range(400)]
        unmatched_day = "2021-06-01" if side == "left" else "2021-06-03"
        for esn, day in (
            ("99999999", "2022-01-01"),
            ("99999999", unmatched_day),
            (None, None),
        ):
            rows += [self._wash() | {"esn": esn, "wash_date": day} for _ in range(60)]
        days = [f"2020-{month:02}-15" for month in range(1, 9)]
        rows += [
            self._wash() | {"esn": f"{side}-only", "wash_date": day} for day in days
        ]
        return self._with_copies(rows)

    def _margin(self) -> str | None:
        if self._chance(0.3):
            return self._random.choice(INVALID_NUMBERS)
        if self._chance(0.5):
            return self._random.choice(NUMBERS)
        return f"{self._random.gauss(50, 2):.3f}"

    def _event(self, columns: list[str], span: int = 15) -> Row:
        row = {
            name: (
                self._margin() if name.startswith("tk_") else self._random.choice(TEXTS)
            )
            for name in columns
        }
        return row | {
            "row_index": "0",
            "esn": self._serial(),
            "event_date": self._date(span),
            "flight_dttm": self._date(span),
            "event_type": self._random.choice(TYPES),
            "engine_family": self._random.choice(FAMILIES),
            "shop_visit": self._random.choice(["FALSE", "FALSE", "TRUE", None]),
        }

    def _stats(self) -> tuple[list[Row], list[Row]]:
        columns = sorted(
            {*self._schemas["stats_left"].names, *self._schemas["stats_right"].names}
        )
        left = [self._event(columns) for _ in range(150)]
        for esn, day in (
            ("99999999", "2022-01-01"),
            ("1", "no date"),
            (None, "2022-01-02"),
        ):
            left += [
                self._event(columns) | {"esn": esn, "event_date": day}
                for _ in range(15)
            ]
        right = [self._event(columns) for _ in range(50)]
        for row in self._random.sample(left, 150):
            changes = {
                k: v for k, v in self._event(columns).items() if self._chance(0.15)
            }
            null_margins = dict.fromkeys(MARGINS) if row["esn"] == "2" else {}
            right.append(row | changes | null_margins)
        left += [self._event(columns) | {"esn": "3", "event_date": "2022-01-18"}] * 6
        return self._with_copies(left), self._with_copies(right)

    def _csv_text(self, dataset: str) -> str:
        is_wash = dataset == "wash"
        columns = list(WASH_COLUMNS if is_wash else STATS_FILE_REQUIRED + EXTRA_COLUMNS)
        self._random.shuffle(columns)
        header = [name.upper() if self._chance(0.01) else name for name in columns]
        header = (
            [""] * self._chance(0.3) + header + ['extra, "odd"'] * self._chance(0.2)
        )
        lines = [header]
        for _ in range(self._random.choice([0, 1, 25, 40])):
            row = self._wash(span=12) if is_wash else self._event(columns, span=3)
            record = [re.sub("[\r\n]", "\t", row.get(name) or "") for name in header]
            lines.append(
                self._random.choice([record] * 20 + [record[:2], [*record, "x"], []])
            )
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator=self._random.choice(["\n", "\r\n"]),
            quoting=self._random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerows(lines if self._chance(0.95) else [])
        body = (
            buffer.getvalue().rstrip("\r\n") if self._chance(0.3) else buffer.getvalue()
        )
        return self._random.choice(["", "", "\ufeff", "\n", "\ufeff\r\n\n"]) + body

    def _files(self) -> list[Row]:
        files = []
        for file_id in range(110):
            delivery_id = self._random.randrange(30)
            dataset = (
                ("wash", "stats")[delivery_id % 2] if self._chance(0.95) else "other"
            )
            files.append(
                {
                    "file_id": file_id,
                    "delivery_id": delivery_id,
                    "dataset": dataset,
                    "side": self._side(),
                    "file_name": f"{file_id}.csv",
                    "csv_text": self._csv_text(dataset),
                }
            )
        return files

    def _side(self) -> str:
        return self._random.choice(SIDES if self._chance(0.92) else ["LEFT", "a/b"])

    def _message(self, message_id: int) -> Row:
        envelope = {
            "message_id": message_id,
            "sent_at": self._instant(),
            "side": self._side(),
        }
        return (
            envelope
            | self._wash(span=8)
            | ({"wash_date": "2024-03-05"} if message_id < 40 else {})
        )

    def _fix(self, fix_id: int) -> Row:
        change_type = self._random.choice(["upsert"] * 6 + ["delete"] * 3 + ["UPSERT"])
        envelope = {
            "fix_id": fix_id,
            "issued_at": self._instant(),
            "change_type": change_type,
        }
        return envelope | self._event(list(MARGINS), span=3)

    def _labelled_pair(self, review_id: int) -> Row:
        row = {
            "review_id": review_id,
            "same_wash": self._random.choice([True, False, None]),
        }
        for side in SIDES:
            wash = self._wash(span=20)
            row[f"{side}_date"], row[f"{side}_type"] = (
                wash["wash_date"],
                wash["wash_type"],
            )
            row[f"{side}_source"], row["esn"] = wash["source_type"], wash["esn"]
        return row


def table_schemas(data_dir: Path) -> dict[str, pa.Schema]:
    """Read the Parquet schema of each table in ``data_dir``."""
    return {name: pq.read_schema(data_dir / f"{name}.parquet") for name in TABLES}


def write_rows(folder: Path, name: str, rows: list[Row], schema: pa.Schema) -> None:
    """Write rows to a Parquet table, filling missing columns with null."""
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def _build_config_rows() -> list[Row]:
    presence_config = {
        "module": "mvp1",
        "input": {"left": "wash_left", "right": "wash_left"},
        "output": {"output_path": "../outside"},
    }
    values_config = {
        "module": "mvp2",
        "input": {"left": "stats_right", "right": "stats_left"},
        "output": {"output_path": "/values/[*]"},
        "parameters": ["esn", "row_index", "ecsw", "ecsw"],
        "difference_calculation_parameters": ["ecsw", "unlisted"],
        "separate_store": "True",
    }
    configs = [
        presence_config,
        values_config,
        values_config | {"parameters": []},
        {},
        presence_config | {"module": ""},
        presence_config | {"input": None},
        presence_config | {"input": {"LEFT": "wash_left", "right": "wash_right"}},
        presence_config | {"input": {"left": "WASH_LEFT", "right": "nothing"}},
        presence_config | {"input": {"left": "stats_left", "right": "wash_right"}},
        values_config | {"parameters": ["region", "Zone", "remarks"]},
        values_config
        | {"parameters": None, "input": {"left": "nothing", "right": "nothing"}},
    ]
    payloads = [f"\n {json.dumps(config)} " for config in configs]
    malformed = [
        "",
        "null",
        "7",
        '"{}"',
        f"[{payloads[0]}]",
        payloads[0].replace('"', "'"),
    ]
    malformed += [payloads[0] + suffix for suffix in ("x", "]", ",1", payloads[0])]
    return [
        {"config_id": k, "config_json": text}
        for k, text in enumerate(payloads + malformed)
    ]
