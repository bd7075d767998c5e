"""Small synthetic test datasets in which nearly every row is an edge case.

The corrupt JSON, invalid UTF-8 and unusual names are deliberate. Most tables are skewed, with a third of rows on one key.
"""

import json
import random
import shutil
from datetime import datetime, timedelta
from decimal import Decimal
from hashlib import md5
from pathlib import Path

import pyarrow.parquet as pq

from insightmill.sources.datasets import COLUMNS
from tests.support import arrow_table, make_definition

TABLES = {name: ddl for name, ddl in COLUMNS.items() if name != "release_files"} | {
    "orders": """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "customer": "c_custkey bigint, c_nationkey int, c_mktsegment string",
    "nation": "n_nationkey int, n_name string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_returnflag string, l_shipdate timestamp_ntz",
}

NAMES = [f"n{i}" for i in range(34)] + [
    "Upper",
    "upper",
    "PENDING_x",
    "é b",
    "config",
    "😀",
    "￮",
    "",
]
KEYS = [
    "a",
    "A",
    " a",
    "a ",
    "",
    " \t",
    "\u00a0",
    "\x1f",
    "o'x",
    'q"\\',
    "é",
    "😀",
    "￮",
    "7",
    "null",
    "guest",
]
KEY_NAMES = ["k", "k", "k", "K", "a.b", 'it\'s "x"', "a/b~", "0", ""]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\\N",
    '""',
    "a,b",
    'say "hi"',
    "back\\",
    "two\nlines",
    "cr\r\nlf\r",
    "\ufeffbom",
    "é😀",
    "#x",
]
STATUSES = [
    None,
    "",
    " ",
    "PENDING",
    "PENDING,",
    "PENDING, ",
    "pending,ab",
    "PROCESSING,a_Wxyz",
    "x,PENDING_x_abcd",
]
STATUSES += [
    "PENPENDING,DING,x",
    "PROPROCESSING,CESSING,",
    "PENDING,PROCESSING,,😀,ab,ab",
]
COLUMN_LISTS = [
    "",
    " , ,",
    "k",
    "k string",
    "K STRING,\r\n\tv decimal(18, 4),",
    "v array< int >,k  bigint, k string",
    "s struct<a:int, b:array<map<string,int>>>, k string",
    "t array<decimal(12,2)>,u array<decimal>, w date",
]
LINKED_CYCLES = {
    "a": ["b"],
    "b": ["a", "b", "c"],
    "c": ["d"],
    "d": ["e"],
    "e": ["f"],
    "f": ["d", "g"],
    "g": ["g"],
}
ORDER_DATES = [
    None,
    datetime(1996, 1, 1),
    datetime(1999, 12, 31, 23, 59, 59, 999999),
    datetime(2000, 1, 1),
]


class _EdgeCaseGenerator(random.Random):
    def hot(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def moment(self) -> datetime:
        """Return a timestamp from a small set to force ties; some fall on the hour or in a daylight saving gap."""
        day = datetime(
            2025, 3, self.choice([3, 8, 9, 9, 10, 16, 17, 23, 24, 28, 29, 30])
        )
        return day + timedelta(
            hours=self.choice([0, 2, 3, 23]),
            microseconds=self.choice([0, 0, 1, 1_800_000_000]),
        )

    def log(self, count: int, make_row) -> list[tuple]:
        """Generate (id, *make_row(), event time, arrival time) rows, one of which is heavily duplicated."""
        rows = []
        for event_id in self.sample(range(count), count):
            event_time = self.moment()
            rows.append(
                (
                    event_id,
                    *make_row(),
                    event_time,
                    event_time
                    + timedelta(hours=self.choice([0, 0, 0, 24, 25, 400, -30])),
                )
            )
        return self.with_copies(rows)

    def with_copies(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
        return self.sample(rows, len(rows))

    def damaged(self, text: str) -> str:
        corruptions = [
            text[:-1],
            text[:-1] + ",}",
            text.replace('"', "'"),
            "\ufeff" + text,
            f"[{text}]",
            "",
            "null",
            "{}",
        ]
        return (
            self.choice(corruptions)
            if self.random() < 0.12
            else self.choice([text, text, f" {text}\r"])
        )

    def document(self, fields: dict) -> str:
        sampled_fields = {
            name: value for name, value in fields.items() if self.random() < 0.93
        }
        return self.damaged(
            json.dumps(sampled_fields, ensure_ascii=self.random() < 0.5)
        )

    def config(self, name: str) -> bytes:
        preceding_names = NAMES[: NAMES.index(name)] if name in NAMES else []
        extra_deps = self.choices(
            [*NAMES, "unknown", None, 7, ["n0"]], k=self.choice([0, 0, 0, 1, 2])
        )
        fields = {
            "version": self.choice(["1"] * 8 + ["1.0", "", 1, None]),
            "run_code": self.choice(["RUN"] * 6 + ["PARK", "park", None, 0]),
            "type": self.choice(["EMR", "emr ", "emr\n", "athena", None, 1]),
            "frequency": self.choice(
                ["hourly", "daily", "weekly", "once", "Daily", None]
            ),
            "storage": self.choice(["dynamo", "Dynamo", ["dynamo"]]),
            "email": self.choice(
                ["a@example.com", "a@example.com ", "a@EXAMPLE.com", 3]
            ),
            "insight_key": self.choice(["k", "K", "v", 5, None]),
            "regenerate": self.choice(["all", "ALL", " all", True]),
            "depends_on": self.choice(
                [[*preceding_names[-1:], *preceding_names[:1], *extra_deps]] * 6
                + [extra_deps, "n0", None, {"a": "n0"}]
            ),
        }
        return self.document(fields).encode() + (
            b"\xff" if self.random() < 0.03 else b""
        )

    def definition_file(self, name: str, file_index: int) -> tuple[str, bytes]:
        left_table, right_table = self.choices(NAMES[:36], k=2)
        query = f"SELECT ' from n1 -- ' /* join n2\n*/ fRoM\tdb.{left_table} a -- from n3\nJOIN/**/{right_table}, xfrom n4"
        content = [
            self.config(name),
            query.encode(),
            self.choice(COLUMN_LISTS).encode(),
        ][file_index]
        path = f"{name}/" + ["config.json", f"{name}.hql", f"{name}.ddl"][file_index]
        return path, (
            self.choice([b"", b"\xe9"])
            if file_index and self.random() < 0.1
            else content
        )

    def upload(self) -> tuple[str, bytes | None]:
        path, content = self.definition_file(
            self.hot([*NAMES[:12], "new"]), self.randrange(3)
        )
        return path, None if self.random() < 0.15 else content

    def export_lines(self) -> list[tuple]:
        rows = []
        for export_id in range(60):
            insight = self.hot([*NAMES[:5], "gone", "é b"])
            exported_at = self.moment()
            landed_at = self.moment()
            key_name = self.choice(KEY_NAMES)
            all_invalid = self.random() < 0.15
            for prefix in self.sample(["a", "B", "😀", "￮"], self.randint(1, 2)):
                for line_no in self.sample(
                    [1, 2, 3, 10, 255, 256, 257, 9000, 2**40], self.randint(1, 9)
                ):
                    key = 7 if all_invalid else self.hot([*KEYS, 7, None, ["a"], True])
                    line = self.document(
                        {
                            "v": self.choice([1, 1, 1, None, "x"]),
                            "V": {},
                            "t": [],
                            key_name: key,
                        }
                    )
                    rows.append(
                        (
                            f"{prefix}/{export_id}.gz",
                            line_no,
                            insight,
                            key_name,
                            line,
                            exported_at,
                            landed_at,
                        )
                    )
        return self.with_copies(rows)

    def request(self) -> tuple:
        tables = [
            *NAMES[:6],
            "é b",
            "site_visits",
            "site_visits",
            "account_profile",
            "Site_Visits",
            "",
        ]
        method = self.hot(
            [*(f"get_{name}" for name in tables), None, "GET_n0", "getXn0", "n0"]
        )
        key_name = self.choice(
            [*KEY_NAMES, *["account_ref"] * 6, "product", "note", None]
        )
        arguments = self.document(
            {key_name or "k": self.hot([*KEYS, *"bcdefghijkl", 7, None])}
        )
        return method, key_name, None if self.random() < 0.03 else arguments

    def visit(self) -> tuple:
        return (
            self.hot([*KEYS, None]),
            self.choice(["ca", "CA", "us", "\t", "", None]),
            self.choice(["mail", None]),
            self.choice(["builder's kit", "Builder's kit", "a", *EDGE_CASE_TEXTS]),
            self.choice(
                [
                    None,
                    *map(Decimal, ["0.00", "-0.05", "0.25", "-12.35", "9999999999.99"]),
                ]
            ),
            self.choice([None, 0, -(2**15)]),
            self.choice([None, 2**31 - 1]),
            self.choice([None, 2**63 - 1, -1]),
            self.choice([None, 0.1, 1e-30, float("inf"), float("nan")]),
            self.choice([None, True, False]),
            self.choice([None, [], [None], self.choices(EDGE_CASE_TEXTS, k=3)]),
            self.choice([None, {"os": None, "width": None}, {"os": "", "width": 0}]),
            self.choice(EDGE_CASE_TEXTS),
        )

    def tables(self) -> dict[str, list[tuple]]:
        files = dict(
            self.definition_file(n, i)
            for n in NAMES
            for i in range(3)
            if self.random() < 0.96
        )
        files |= {
            "top.txt": b"",
            "n1/old/config.json": b"{}",
            "extra/Config.json": b"{}",
            "n2/N2.hql": b"x",
        }
        for name, dependencies in LINKED_CYCLES.items():
            files |= make_definition(name, depends_on=dependencies, regenerate="all")
        event_types = ["changed", "processed", "triggered"] * 4 + [
            "regenerate",
            "deleted",
            "Changed",
            "set",
            None,
        ]
        visits = self.log(300, self.visit)
        return {
            "definition_files": [(*file, self.moment()) for file in files.items()],
            "definition_uploads": self.log(150, self.upload),
            "fingerprint_vault": self.with_copies(
                _vault_rows(files) + [(None, None, None), ("gone", "1", None)]
            ),
            "insight_status": [
                (name, self.choice(STATUSES))
                for name in self.sample([*NAMES, "unknown", "gone"], 30)
            ],
            "status_writes": self.log(
                300,
                lambda: (
                    self.hot(NAMES),
                    self.choice(event_types),
                    self.choice([None, "", "w_abcd", "xPENDING"]),
                ),
            ),
            "run_notices": self.log(
                300,
                lambda: (
                    self.choice(
                        [
                            "SUCCEEDED",
                            "SUCCEEDED",
                            "FAILURE",
                            "FAILURE",
                            "failure",
                            None,
                        ]
                    ),
                    self.document({"insight_name": self.hot([*NAMES, "unknown", 7])}),
                ),
            ),
            "export_lines": self.export_lines(),
            "lookup_requests": self.log(900, self.request),
            "site_visits": [
                (*row[:-2], None if row[0] % 17 == 1 else row[-2], row[-1])
                for row in visits
            ],
            "orders": [
                (
                    order_key,
                    self.hot([1, -2, 3, 2**62, 99, None]),
                    self.choice(EDGE_CASE_TEXTS),
                    self.choice(
                        [None, 1.005, -2.675, 10.0, 1e30, float("nan"), float("inf")]
                    ),
                    self.choice(ORDER_DATES),
                    self.choice(["1-URGENT", None]),
                )
                for order_key in range(120)
            ],
            "customer": [
                (1, 0, "BUILDING"),
                (-2, 1, "building"),
                (3, None, "BUILDING"),
                (2**62, 0, None),
            ],
            "nation": [(0, "NATION_0"), (1, "NATION_1"), (2, "NATION_2")],
            "lineitem": self.with_copies(
                [
                    (
                        1,
                        n % 3 or None,
                        n % 4 or None,
                        self.choice(EDGE_CASE_TEXTS),
                        self.choice(ORDER_DATES),
                    )
                    for n in range(40)
                ]
            ),
        }


def _vault_rows(files: dict[str, bytes]) -> list[tuple]:
    paths_by_name = {
        name: (f"{name}/config.json", f"{name}/{name}.hql", f"{name}/{name}.ddl")
        for name in NAMES[::2]
    }
    return [
        (name, "1", md5(b"".join(files.get(p, b"") for p in paths)).hexdigest())
        for name, paths in paths_by_name.items()
    ]


def _write(output_dir: Path, sample_dir: str, tables: dict[str, list[tuple]]) -> str:
    for name, ddl in TABLES.items():
        pq.write_table(
            arrow_table(ddl, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    shutil.copyfile(
        Path(sample_dir) / "release_files.parquet", output_dir / "release_files.parquet"
    )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, sample_dir: str, seed: int = 1) -> str:
    """Write the edge-case tables and copy the released definitions from the sample data."""
    return _write(output_dir, sample_dir, _EdgeCaseGenerator(seed).tables())


def write_empty_tables(output_dir: Path, sample_dir: str) -> str:
    """Write empty tables and copy the released definitions from the sample data."""
    return _write(output_dir, sample_dir, {})
