"""A small synthetic shop dataset with the data quality issues and skew the jobs must handle.

A third of the log belongs to one session, many rows are duplicates or share an arrival time, and
some are future-dated, arrive late, or contain nulls, padding, quotes and subtly malformed ids.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from cartwise.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
START = datetime(2025, 3, 3)
DAYS = [0, 1, 4, 9, 55, 56, 63]
FAMILIES = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 120, 999_999_999_999_999_999]
BUNDLES = [(0, 1, 2, 3), (1, 11, 13), (4, 5), (0, 6)]
ODD_IDS = [
    None,
    "",
    " ",
    "U-1",
    "u-1 ",
    'u-"2',
    "u,(3)",
    "#u\\4",
    "ü-￮",
    "ü-\U0001f6d2",
]
ODD_TOKENS = [
    "",
    " {}1",
    "{}1 ",
    "7",
    "{}007",
    "{}" + "9" * 19,
    "{}٣",
    "p{}-2",
    "{}77",
    "{}3\r",
]
ODD_DAYS = [None, "", "D-3", "d-?", "d--1", "d-10000", "d-003", "d-9999"]
ODD_LISTS = [
    None,
    "",
    "[]",
    "[1,2]",
    "[1, 2",
    "[f-1]",
    "[3, 3]",
    "[01]",
    "[1, 2, 3, 4, 5, 6]",
]
ODD_CONFIDENCES = [None, "", "NaN", "62,5", "8.5E-4", "0", "100", "250.0", "-1", "80"]
ODD_PRICES = [None, float("nan"), 0.0, -5.0, 1e9, 0.004, 0.125]
ODD_PROPS = [
    None,
    "",
    "[1]",
    '{"k": "7"}',
    '{"k": -7}',
    '{"k": 7.0}',
    '{"k": 7',
    '{"k": 7} x',
]
ODD_PROPS += [
    '{"a": {"k": 7}}',
    '{"K": 7}',
    '{"k": 07}',
    '{"k": 1000000000000000000}',
    '{"k": [7]}',
]


def write_rows(path: str, table_name: str, rows: list[tuple]) -> None:
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: str, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables. Any missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_rows(table_path(data_dir, name), name, tables.get(name, []))
    return data_dir


class EdgeCaseShop:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        log = self.log()
        catalog = self.catalog()
        rules = self.rules()
        log_lines = [self.line("\t", row[:5]) for row in log]
        fired_rules = [
            f"({self.user()},f-1,{self.listed('f-', ' ')})" for _ in range(60)
        ]
        fired_rules += [
            "",
            "(u-1,f-1)",
            "(,f-1,f-2)",
            "u-2,f-1,f-(3)  f-4,more",
            "(u-99,f-1,)",
        ]
        return {
            "shop_log": log,
            "product_catalog": catalog,
            "catalog_changes": self.changes(),
            "log_lines": [
                (n, f"log-{n // 100}.tsv", line) for n, line in enumerate(log_lines)
            ],
            "catalog_lines": list(
                enumerate(self.line(";", row) for row in catalog * 2)
            ),
            "family_transactions": [
                (*row[:3], self.listed("f-", ";"), row[4]) for row in log
            ],
            "stored_rules": rules,
            "stored_histories": [
                (self.user(), self.listed("f-", " ")) for _ in range(70)
            ]
            * 2,
            "fired_rule_lines": list(enumerate(fired_rules)),
            "lineitem": self.order_lines(),
            "part": [
                (n, self.usually(f"Brand#{n}", [None, "brand#1"])) for n in range(14)
            ],
            "events": self.clicks(),
        }

    def usually(self, value, edge_cases, edge_case_rate: float = 0.08):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else value
        )

    def user(self) -> str | None:
        return self.usually(f"u-{max(0, self.random.randrange(-15, 30))}", ODD_IDS)

    def picks(self) -> list[int]:
        bundle = [n for n in self.random.choice(BUNDLES) if self.random.random() < 0.8]
        return bundle + self.random.choices(
            range(len(FAMILIES)), k=self.random.randrange(2)
        )

    def listed(
        self, prefix: str, separator: str, items: list[int] | None = None
    ) -> str | None:
        ids = [
            f"{prefix}{FAMILIES[n] if prefix == 'f-' else n}"
            for n in items or self.picks()
        ]
        edge_cases = [token.format(prefix) for token in ODD_TOKENS] + ["p-5"]
        return self.usually(
            separator.join(self.usually(i, edge_cases) for i in ids), [None], 0.02
        )

    def line(self, separator: str, fields: tuple) -> str:
        text = separator.join(field or "" for field in fields)
        truncated = text.rpartition(separator)[0]
        return self.usually(
            text, ["", truncated, f"{text}{separator}x", " " + text.replace("\t", " ")]
        )

    def log(self) -> list[tuple]:
        rows = []
        for i in range(420):
            user = self.user()
            day = self.random.choice(DAYS)
            items = self.picks()
            session = "endless" if i % 3 == 0 else self.usually(f"s-{i}", ODD_IDS, 0.03)
            event_time = START + timedelta(
                days=day, hours=self.random.choice([0, 9, 23])
            )
            for _ in range(self.random.randint(1, 4)):
                event_time += timedelta(minutes=self.random.choice([0, 0, 30, 60, 61]))
                late_arrivals = [
                    event_time + timedelta(hours=hours) for hours in (49, 72, 240)
                ]
                row = (
                    self.usually(f"d-{(event_time - START).days}", ODD_DAYS),
                    user,
                    session,
                    self.listed("p-", ",", items[self.random.randrange(2) :]),
                    self.usually(
                        self.random.choice(["VIEW", "SALE"]),
                        [None, "", "sale", "SALE "],
                    ),
                    self.usually(event_time, late_arrivals),
                )
                rows += [row] * self.usually(1, [2, 5])
        return rows

    def order_lines(self) -> list[tuple]:
        return [
            (
                order,
                self.usually(part, [None, 99]),
                self.usually(4 ** (part % 7) / 4, ODD_PRICES),
            )
            for order in range(90)
            for part in self.picks()
        ]

    def clicks(self) -> list[tuple]:
        rows = []
        for _ in range(600):
            event_time = START + timedelta(minutes=15 * self.random.randrange(400))
            row = (
                self.usually(max(0, self.random.randrange(-3, 5)), [None]),
                self.usually(
                    event_time, [None, event_time + timedelta(microseconds=1)], 0.2
                ),
                self.random.choice(["view", "purchase", "Purchase", None]),
                self.usually(
                    f'{{"a": 1, "k": {self.random.choice(FAMILIES)}}}', ODD_PROPS, 0.3
                ),
            )
            rows += [row] * self.usually(1, [2, 5])
        return rows

    def catalog(self) -> list[tuple]:
        categories = ["boots", "Boots", "bags", "décor", "￮", "\U0001f6d2", "", None]
        valid_rows = [
            (f"p-{n}", f"f-{family_no}", categories[n % 8])
            for n, family_no in enumerate(FAMILIES)
        ]
        dirty_families = [
            " f-1 2",
            "f-012",
            "F-3",
            "f-n/a",
            "  ",
            None,
            "f-4 ",
            "f-" + "1" * 19,
        ]
        dirty_rows = [
            (f"p-{n + 4}", family, "kids") for n, family in enumerate(dirty_families)
        ]
        invalid_rows = [("p-77", " ", None), ("", "f-1", "bags"), (None, "f-2", "bags")]
        return (
            valid_rows
            + valid_rows[:3]
            + dirty_rows
            + invalid_rows
            + [(" p-1", "f-9", "bags")]
        )

    def changes(self) -> list[tuple]:
        change_events = [
            (
                i,
                self.usually(
                    f"p-{self.random.choice([0, 0, 0, 4, 5, 9, 77, 500])}", [None, ""]
                ),
                self.usually(
                    f"f-{self.random.choice(FAMILIES)}", [None, "", "f- 2", "x"], 0.2
                ),
                self.usually(
                    self.random.choice(["UPSERT", "UPSERT", "DELETE"]), [None, "delete"]
                ),
                START + timedelta(days=self.random.randrange(4)),
            )
            for i in range(40)
        ]
        return change_events + change_events[::3]

    def rules(self) -> list[tuple]:
        rows = []
        for _ in range(160):
            pool = self.random.choice([FAMILIES, FAMILIES[:4], FAMILIES[:7]])
            superset = self.random.sample(pool, self.random.choice([2, 2, 2, 3, 4]))
            row = (
                self.usually(
                    self.random.choice(["baseline", "candidate"]), ["", "a/b=c +%20"]
                ),
                self.usually(len(superset), [2, 9]),
                self.usually(str(superset[1:]), ODD_LISTS, 0.15),
                self.usually(str(superset), ODD_LISTS),
                self.usually(
                    str(self.random.randrange(1, 9) * 12.5), ODD_CONFIDENCES, 0.2
                ),
            )
            rows += [row] * self.usually(1, [2, 20])
        return rows
