"""Generate a small dataset in which every column contains edge-case values for its type.

All data, including the malformed CSV lines, is synthetic.
"""

import random
from datetime import date, timedelta

from pyspark.sql import SparkSession

from tests.support import message, table
from tillcast.layouts import DAYS_LAYOUT, STORES_LAYOUT, Layout
from tillcast.sources.tables import table_path

NAN, INF = float("nan"), float("inf")
# The emoji sorts after the full-width letter by code point, but before it by UTF-16 code unit.
TEXTS = [
    "a",
    "a",
    "A",
    "a ",
    "",
    "b.c`d",
    'say "x", y',
    "two\nlines",
    "(none)",
    "ｚ",
    "\U0001f600",
    None,
]
HOLIDAYS = ["0", "0", "0.0", "00", "0.", "0\n", " 0", "-0", "a", "A", "", None]
DATES = [date(2020, 12, 26) + timedelta(days) for days in range(12)] + [
    date(2020, 2, 29),
    date(1900, 1, 1),
    None,
]
CSV_VALUES = {
    "date": ["2021-01-02", "2020-02-29", '"2021-01-03"', ""],
    "double": ["10.5", "0", "-3.25", '"7"', "9" * 400, ""],
    "string": [
        "a",
        "0.0",
        '"x,y"',
        '"say ""x"""',
        '""',
        " pad ",
        "Mär",
        "lone\rreturn",
        "",
    ],
    "int": ["1", "0", "3.0", "-0", '"2"', "2147483647", ""],
    "bigint": ["1", "2", "3.00", "007", "-4", "9223372036854775807", ""],
}
MALFORMED_CSV_VALUES = [
    "2021-02-30",
    "2021-1-2",
    "0000-01-01",
    "1.5",
    "1e3",
    " 1",
    "+1",
    "1.",
    "2147483648",
    "9" * 20,
]
MALFORMED_CSV_VALUES += [
    "١",
    "NaN",
    '"open',
    'in"side',
    '"a"b',
    "one,more",
    "1\r",
    "1\u2028",
]


def csv_text(rng: random.Random, layout: Layout) -> str | None:
    """Generate CSV text with shuffled, missing, duplicate and unknown columns, and some malformed lines."""
    fields = [
        (field.header, field.type) for field in layout.fields if rng.random() < 0.9
    ]
    fields += rng.sample(
        [("", "int"), ("Remark", "string"), ("Store", "string"), ("store", "int")], 2
    )
    rng.shuffle(fields)
    lines = [
        ",".join(rng.choice([name, f'"{name}"']) for name, _ in fields)
        + '"' * (rng.random() < 0.1)
    ]
    for _ in range(rng.randrange(25)):
        values = [
            rng.choice(
                MALFORMED_CSV_VALUES if rng.random() < 0.04 else CSV_VALUES[data_type]
            )
            for _, data_type in fields
        ]
        lines.append("" if rng.random() < 0.05 else ",".join(values))
    line_end = rng.choice(["\n", "\r\n"])
    return line_end.join(lines) + rng.choice(["", line_end])


def generate_csv_files(rng: random.Random, layout: Layout, n_files: int) -> list[tuple]:
    texts = [
        None,
        "",
        "\n",
        "\n1\n1,2",
        *[csv_text(rng, layout) for _ in range(n_files)],
    ]
    return [
        (file_id, f"file_{file_id:04d}.csv", text)
        for file_id, text in enumerate(texts, start=1)
    ]


def write_edge_case_tables(spark: SparkSession, data_dir: str) -> None:
    rng = random.Random(7)
    choice = rng.choice

    def make_sales_row(store_ids: list, holidays: list = HOLIDAYS) -> tuple:
        store_id = choice(store_ids)
        sales = (
            choice([0.0, -5.0, NAN, INF, -INF, None])
            if rng.random() < 0.2
            else rng.uniform(1, 900)
        )
        return (
            store_id,
            choice(DATES),
            choice([0, 1, 2, 7, 10, None]),
            0.0 if store_id == 12 and holidays is HOLIDAYS else sales,
            choice([-1, 0, 35, 80, 81, None]) if store_id != 3 else -choice([3, 4]),
            None if store_id == 2 else choice([0, 1, 1, 2, None]),
            choice([0, 1, 0, 1, 2, 10, None]),
            choice(holidays),
            choice([0, 1, -1, None]),
        )

    def make_store_row(store_id: int | None) -> tuple:
        competition_since = (
            choice([1, 12, 13, None]),
            choice([1900, 2020, 2021, 2030, None]),
        )
        promo2 = (
            choice([0, 1, None]),
            choice([1, 2, 53, None]),
            choice([2020, 2021, None]),
        )
        return (
            store_id,
            choice(TEXTS),
            choice(TEXTS),
            choice([-7, 0, 250, None]),
            *competition_since,
            *promo2,
            choice(TEXTS),
        )

    def make_forecast_row() -> tuple:
        scale = choice(["identity", "log", "log2", "log1p", "identity", "LOG", None])
        predicted = (
            choice([NAN, INF, -INF, None, 0.0, -3.0, 5000.0])
            if rng.random() < 0.2
            else rng.uniform(1, 6)
        )
        actual = (
            choice([NAN, INF, None, 0.0, -1.0])
            if rng.random() < 0.2
            else rng.uniform(5, 90)
        )
        return (
            choice(history_store_ids),
            choice(DATES),
            choice(["m", "M", "m ", ""]),
            choice(DATES),
            scale,
            predicted,
            actual,
        )

    history_store_ids = [1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 10, 12, -1, 99, None]
    future_store_ids = [*history_store_ids, 11, 98]
    future_holidays = ["0.00", "a", "new", None]
    history = [make_sales_row(history_store_ids) for _ in range(300)]
    stores = [
        make_store_row(store_id) for store_id in (-1, 1, 2, 3, 4, 5, 6, 10, 11, 12, 13)
    ]
    reports = [
        message(report_id, choice([0, 1, 30, 60]), make_sales_row(future_store_ids))
        for report_id in range(120)
    ]
    revisions = [
        message(
            revision_id, choice([0, 1]), make_store_row(choice([1, 2, 3, 50, None]))
        )
        for revision_id in range(20)
    ]
    revisions.append(message(20, 2, stores[5]))
    tied_forecasts = [
        (13, DATES[0], name, DATES[0], "identity", 110.0, 100.0) for name in ("m", "M")
    ]
    degenerate_forecasts = [
        (13, DATES[0], "zero", None, "identity", 0.0, 9.0),
        (1, None, "unusable", None, None, 1.0, 1.0),
    ]
    tables = {
        "history_days": history
        + history[:10]
        + [(1, DATES[0], 6, 50.0, 9, 1, 0, "0", 0)] * 150,
        "holdout_days": [
            make_sales_row(future_store_ids, future_holidays) for _ in range(120)
        ],
        "planned_days": [
            row[:3] + row[5:]
            for row in (
                make_sales_row(future_store_ids, future_holidays) for _ in range(60)
            )
        ],
        "stores": stores,
        "day_reports": reports + reports[:10] + reports[:1] * 60,
        "store_revisions": revisions + revisions[:5],
        "forecast_log": [make_forecast_row() for _ in range(400)]
        + tied_forecasts
        + degenerate_forecasts,
        "day_files": generate_csv_files(rng, DAYS_LAYOUT, 40),
        "store_files": generate_csv_files(rng, STORES_LAYOUT, 15),
    }
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(2).write.parquet(table_path(data_dir, name))
