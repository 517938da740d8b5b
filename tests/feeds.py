"""Small test feeds. All names and text are synthetic, and many values are deliberately invalid."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from depotlens.schema import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(2,1)": pa.decimal128(2, 1),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(28,6)": pa.decimal128(28, 6),
    "array<float>": pa.list_(pa.float32()),
}

NAN, INF = float("nan"), float("inf")


def to_arrow(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the feed's schema, filling omitted columns with nulls."""
    schema = pa.schema(
        {c: _ARROW_TYPES[dtype] for c, dtype in TABLES[name].columns.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def write_feeds(feed_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables as Parquet, with an empty table for every other feed."""
    feed_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in (
        {spec.feed or spec.name: [] for spec in TABLES.values()} | tables
    ).items():
        pq.write_table(to_arrow(name, rows), feed_dir / f"{name}.parquet")
    return str(feed_dir)


def make_rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_edges(label: str, *edges: tuple) -> list[dict]:
    """Build ``delivered_edges`` rows from (edge id, source, item) tuples."""
    return [
        row | {"edge_label": label}
        for row in make_rows(" ".join(TABLES[label].columns), *edges)
    ]


def vector(*prefix: float) -> list[float]:
    """Zero-pad the given values to the feeds' vector dimension."""
    return [*prefix, *[0.0] * (96 - len(prefix))]


_WORDS = "late crushed prompt seal pump rust gale dock Café 7 x9 LOW delay".split()
_EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "霧渡倉庫 🚚",
    "?!",
    "rust " * 3000 + "gale",
    "pump\x00seal",
]
_NAMES = ["Bolt", "Bolt", "bolt", "Bo", "B", "Été", "a, b", " ", "～", "🚚", "", None]
_INVALID_DATES = [
    "2025-02-29",
    "2025-3-7",
    " 2025-06-11",
    "2025-06-11\n",
    "0000-01-01",
    "2025-06-11T",
    "２０２５-06-11",
    "tbc",
    "",
    None,
]
_EDGE_CASE_DATES = ["0001-01-01", "1582-10-10", "2024-02-29", "9999-12-31"]
_TIMESTAMPS = [
    "2025-03-30 02:30:00",
    "2025-03-09 02:30:00",
    "2025-01-01 00:00:00",
    "2025-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "9999-12-31 23:59:59",
]
_INVALID_TIMESTAMPS = [
    "2025-04-11 24:00:00",
    "2025-04-11T09:30:00",
    "2025-04-11 09:30:60",
    "2025-04-11",
    "2025-02-30 09:00:00",
    "2025-04-11 09:30:00 ",
    "",
    None,
]
_WEIGHTS = [
    "low",
    "medium",
    "heavy",
    "HEAVY!",
    " Heavy ",
    "heavy\t",
    "items heavy",
    "light",
    "未定",
    "",
    " ",
    None,
]
_DELAYS = [
    "low delay",
    "Low-Delay",
    "medium delay",
    "high delay",
    "fast delivery",
    "?",
    "",
    None,
]
_QUANTITIES = [
    None,
    *map(Decimal, ["0", "0.5", "-0.5", "2.5", "-3", "12.000001", "400"]),
]
_INVALID_VECTORS = [
    None,
    [],
    vector(),
    vector(-0.0),
    vector(NAN),
    vector(1, INF),
    vector(-INF),
    vector(1, None),
    vector(1)[1:],
    [*vector(1), 1.0],
]
_VECTOR_TEXTS = [
    None,
    "",
    "  ",
    "[]",
    "[",
    "]",
    "[1,2",
    "1,,2",
    "1,2,",
    "NaN",
    "1e39",
    "0x1p3",
    "1f",
    "1.2.3",
    ".",
    "\t1",
    "1\n",
    "[[1]]",
    "1e-60",
    " [ +1. , -.5E+1 ] ",
    ",".join(["0.1"] * 96),
    f" [{', '.join(['-2e-3'] * 96)}] ",
    ",".join("1" * 20000),
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all regular feeds with low cardinality to force ties, duplicates and orphaned keys.

    Only the feeds' guarantees are enforced: keys are unique or repeat only in exact duplicate
    rows, except in shipments and documents.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_replace(value, replacements: list, probability: float = 0.15):
        return choice(replacements) if rng.random() < probability else value

    def make_ids(count: int) -> list[int]:
        return [-(2**63), -3, 0, 2**53 + 1, 2**63 - 1, *range(1, count - 4)]

    def gen_fk(count: int) -> int | None:
        return maybe_replace(
            maybe_replace(choice(make_ids(count)), [1], 0.2), [None, 9999], 0.1
        )

    def gen_varchar(max_length: int) -> str | None:
        return maybe_replace(
            choice(_NAMES), ["🚚" * max_length, "x" * (max_length + 1)], 0.06
        )

    def gen_text() -> str | None:
        return maybe_replace(
            " ".join(rng.choices(_WORDS, k=rng.randint(1, 4))), _EDGE_CASE_TEXTS
        )

    def gen_date() -> date:
        return date(2025, 10, 1) + timedelta(
            choice([0, 1, 30, 89, 90, 91, 92, 120, 456, 457, 500])
        )

    def gen_date_str() -> str | None:
        return maybe_replace(gen_date().isoformat(), _INVALID_DATES + _EDGE_CASE_DATES)

    def gen_timestamp_str() -> str | None:
        return maybe_replace(choice(_TIMESTAMPS), _INVALID_TIMESTAMPS)

    def gen_timestamp() -> datetime | None:
        return maybe_replace(
            datetime(2025, 3, choice([8, 9, 30]), choice([0, 2, 23]), 30, 0, 1), [None]
        )

    def gen_vector() -> list | None:
        scale = choice([1, 1, 0.5, 2])
        return maybe_replace(
            vector(*(scale * choice([-1, 0, 0.25, 1]) for _ in range(4))),
            _INVALID_VECTORS,
        )

    def gen_price() -> Decimal | None:
        return choice([None, Decimal("0.00"), Decimal("-1.50"), Decimal("99999999.99")])

    def make_table(name: str, keys: list, make_values) -> list[dict]:
        rows = [
            dict(zip(TABLES[name].columns, (key, *make_values()), strict=True))
            for key in keys
        ]
        if TABLES[name].repeats:
            rows += rng.choices(rows, k=len(rows) // 5) + [rows[5]] * 12
        return rng.sample(rows, len(rows))

    ratings = [None, *map(Decimal, ["3.9", "4.0", "4.1", "4.1", "5.0", "9.9", "-1.0"])]
    stock_quantities = [None, -5, 0, 100, 100, 101, 150, 150, 400, 400, 7000, 2**40]
    labels = [name for name, spec in TABLES.items() if spec.feed]
    factories = {
        "suppliers": (
            make_ids(30),
            lambda: (
                gen_varchar(100),
                gen_varchar(100),
                gen_varchar(20),
                gen_varchar(100),
                gen_varchar(255),
                gen_timestamp_str(),
                gen_timestamp_str(),
            ),
        ),
        "supply_items": (
            make_ids(90),
            lambda: (
                gen_varchar(100),
                maybe_replace(
                    choice(["Power", "power", "Water"]), [None, "", "x" * 51]
                ),
                gen_price(),
                choice(stock_quantities),
                gen_fk(34),
                choice(_WEIGHTS),
            ),
        ),
        "warehouses": (
            make_ids(45),
            lambda: (
                gen_varchar(100),
                choice(_QUANTITIES),
                gen_varchar(100),
                gen_fk(34),
            ),
        ),
        "stock_levels": (
            make_ids(130),
            lambda: (gen_fk(90), gen_fk(45), choice(_QUANTITIES)),
        ),
        "purchase_orders": (
            make_ids(110),
            lambda: (
                gen_date_str(),
                gen_date_str(),
                maybe_replace(gen_date_str(), ["x" * 51], 0.03),
                gen_fk(12),
                maybe_replace("Open", [None, "", "open", "x" * 21], 0.3),
            ),
        ),
        "order_items": (
            make_ids(220),
            lambda: (gen_fk(110), gen_fk(90), choice(_QUANTITIES), gen_price()),
        ),
        "shipments": (
            [gen_fk(50) for _ in range(90)],
            lambda: (gen_date_str(), gen_fk(45), gen_varchar(100), gen_varchar(50)),
        ),
        "shipment_reports": (
            make_ids(100),
            lambda: (
                gen_fk(50),
                gen_text(),
                gen_timestamp(),
                gen_varchar(100),
                gen_vector(),
            ),
        ),
        "supplier_reviews": (
            make_ids(120),
            lambda: (
                gen_fk(34),
                gen_text(),
                choice(ratings),
                gen_timestamp(),
                gen_varchar(100),
                gen_vector(),
                choice(_DELAYS),
            ),
        ),
        "maintenance_logs": (
            make_ids(130),
            lambda: (
                gen_fk(60),
                maybe_replace(gen_date(), [None]),
                gen_text(),
                gen_fk(9),
                maybe_replace(gen_date(), [None]),
                gen_vector(),
            ),
        ),
        "procurement_documents": (
            [gen_fk(30) for _ in range(120)],
            lambda: (
                gen_varchar(100),
                gen_text(),
                gen_fk(30),
                gen_timestamp_str(),
                choice(_VECTOR_TEXTS),
            ),
        ),
        "user_questions": (
            make_ids(20),
            lambda: (maybe_replace(gen_text(), ["x" * 501], 0.05), gen_vector()),
        ),
        "shipment_items": (
            make_ids(200),
            lambda: (gen_fk(50), gen_fk(90), choice(_QUANTITIES)),
        ),
        "delivered_edges": (
            make_ids(400),
            lambda: (
                maybe_replace(choice(labels), [None, labels[0].upper()]),
                gen_fk(20),
                gen_fk(220),
                gen_fk(130),
                gen_fk(20),
            ),
        ),
        "new_reviews": (make_ids(40), lambda: (gen_fk(34), gen_text(), gen_vector())),
        "new_orders": (
            make_ids(60),
            lambda: (gen_date_str(), gen_date_str(), gen_fk(20)),
        ),
    }
    tables = {name: make_table(name, *factory) for name, factory in factories.items()}
    for question in tables["user_questions"]:
        if question["question_id"] == 7:
            question.update(
                question_text="Prompt at the dock?", question_vector=vector(1, 0.25)
            )
    return tables
