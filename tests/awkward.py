"""Small test tables covering the edge cases the jobs must handle.

They include nulls in every column, duplicate rows and keys, unmatched ids, ties, skew (one row makes up a third of
its table), deletes without an insert and malformed CSV files. All names, contact details and errors are synthetic.
"""

import random
from datetime import date, datetime

from tests.support import csv_line, money
from tillhouse.functions.dates import DAY_NAMES, MONTH_NAMES
from tillhouse.sources import feeds

# Case, whitespace and Unicode normalization variants, plus characters that sort differently in UTF-16 and by code point.
TEXTS = [
    "Ann",
    "ann",
    "Ann ",
    "",
    "Null",
    "NULL",
    "Zoë",
    "Zoë",
    "～",
    "\U0001f600",
    'Say "hi", Bo',
]
AMOUNTS = [money(value) for value in (0, 5, 5, 10, 10, -5, "19.99", "99999999.99")]
DATES = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 4),
    date(2024, 2, 29),
    date(2024, 4, 1),
    date(2024, 4, 2),
]
TIMESTAMPS = [
    datetime(2026, 3, 8, 2, 30),  # Nonexistent in New York (DST starts)
    datetime(2026, 7, 12, 23, 59, 59),
    datetime(2026, 7, 13),
    datetime(2026, 7, 13, 0, 59, 59),
    datetime(2026, 7, 13, 1),
    datetime(2026, 11, 1, 1, 30),  # Ambiguous in New York (DST ends)
]
BAD_FIELDS = [
    *(
        "1.5",
        " 1",
        "1 ",
        "1e3",
        "9223372036854775808",
        "١",
        "tbd",
        "99999999.995",
        ".5",
        "5.",
        "+7",
        "007",
    ),
    *(
        "2026-02-30",
        "2026-7-01",
        "2026",
        "2026-07-01 24:00:00",
        "2026-07-01T10:00:00",
        "x" * 101,
        "\U0001f600" * 20,
    ),
    *('"open', 'in"side', '"closed"after', '""', '"null"', "NULL", "a,b", "1 "),
]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def choose_nullable(values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def generate_rows(count: int, *choices) -> list[tuple]:
        rows = [tuple(map(choose_nullable, choices)) for _ in range(count)]
        return rows + rng.sample(rows, count // 8)

    def add_skew(rows: list[tuple]) -> list[tuple]:
        skewed_rows = rows + [next(row for row in rows if None not in row)] * (
            len(rows) // 2
        )
        return rng.sample(skewed_rows, len(skewed_rows))

    dim_keys = range(1, 13)
    foreign_keys = range(1, 15)
    quantities = [-1, 1, 2, 3]
    labels = TEXTS[:3]
    sale_columns = (
        range(1, 90),
        foreign_keys,
        foreign_keys,
        foreign_keys,
        quantities,
        DATES,
        AMOUNTS,
    )
    history = add_skew(generate_rows(100, *sale_columns))
    new_sales = add_skew(generate_rows(50, *sale_columns)) + rng.sample(history, 10)
    cdc_rows = add_skew(generate_rows(40, range(1, 20), *sale_columns[1:]))
    actions = ["INSERT"] * 6 + ["DELETE"] * 4 + ["insert", "TRUNCATE"]
    emails = [f"user{i}@shop.example" for i in range(25)] + ["NULL", "", "1@1"]
    phones = [f"555-01{i:02}" for i in range(25)] + ["n/a", "", "1@1"]
    fact_keys = (range(1, 250), foreign_keys, foreign_keys, range(1, 5), range(1, 5))
    periods = ([*MONTH_NAMES, "Smarch"], ["Q1", "Q2"], [2023, 2024])
    statuses = ["Delivered", "delivered", "Delivered "]
    batches = [0, 1, 2, 15, 16, 20, 20, 21]

    rows_by_table = {
        "fact_sales": add_skew(generate_rows(300, *fact_keys, quantities, AMOUNTS)),
        "dim_customer": generate_rows(20, dim_keys, TEXTS, labels, labels, labels),
        "dim_product": generate_rows(20, dim_keys, TEXTS, labels, labels, AMOUNTS),
        "dim_branch": generate_rows(
            24, range(1, 9), labels, labels[:2], labels[:2], labels[:2], labels[:1]
        ),
        "dim_date": generate_rows(
            10, range(1, 6), DATES[:-1], [1], DAY_NAMES, [1], *periods, ["Yes", "No"]
        ),
        "sales_history": history,
        "new_sales": [
            (i, rng.choice(TIMESTAMPS), *row) for i, row in enumerate(new_sales)
        ],
        "sales_changes": [
            (
                i,
                rng.choice(batches),
                rng.choice(actions),
                rng.random() < 0.3,
                *rng.choice(cdc_rows),
            )
            for i in range(400)
        ],
        "food_orders": add_skew(
            generate_rows(
                100, *sale_columns[:3], quantities, TIMESTAMPS, statuses, AMOUNTS
            )
        ),
        "food_customers": generate_rows(
            30, range(1, 25), TEXTS, TEXTS, emails, phones, labels
        ),
        "food_items": generate_rows(15, dim_keys, TEXTS, AMOUNTS, labels, labels),
    }
    rows_by_table["stage_lines"] = _generate_stage_lines(
        rng, rows_by_table | {"sales_staging": new_sales}
    )
    customer_changes = add_skew(
        generate_rows(
            90, range(1, 14), DATES[1:], TEXTS, labels[:1], labels[:1], labels[:2]
        )
    )
    return rows_by_table | {
        "customer_changes": [(i, *row) for i, row in enumerate(customer_changes)]
    }


def _generate_stage_lines(
    rng: random.Random, rows_by_table: dict[str, list[tuple]]
) -> list[tuple]:
    def quote_row(row: tuple, quote_all: bool = False) -> list:
        def quote_field(value):
            needs_quotes = value is not None and (quote_all or isinstance(value, str))
            return '"' + str(value).replace('"', '""') + '"' if needs_quotes else value

        return list(map(quote_field, row))

    files = {("other/notes", "readme.csv"): ["belongs to no feed"]}
    for feed in feeds.ALL_FEEDS:
        source_rows, header = rows_by_table[feed.table], ",".join(feed.columns)
        clean = [csv_line(quote_row(row)) for row in source_rows]
        all_quoted = [csv_line(quote_row(row, quote_all=True)) for row in source_rows]
        malformed = [
            csv_line([*fields[:col_index], bad_field, *fields[col_index + 1 :]])
            for col_index in range(len(feed.columns))
            for bad_field in BAD_FIELDS
            for fields in [quote_row(rng.choice(source_rows))]
        ]
        files |= {
            (feed.folder, "2026-10-25.csv"): [header, *clean[::2], ""],
            (feed.folder, "2026-10-26 damaged.csv"): [
                header,
                *clean[:3],
                "",
                header,
                *malformed,
                ",",
                "   ",
            ],
            (feed.folder, "2026-10-27 header only.csv"): [header],
            (feed.folder, "2026-10-28 [100%]+{quoted}.csv"): [
                header,
                *all_quoted[1::2],
            ],
            (feed.folder, "2026-10-29 empty header.csv"): ["", *clean[:4]],
            (feed.folder, "2026-10-30 record as header.csv"): clean[4:8],
            (feed.folder, "2026-10-31 line of spaces.csv"): [header, clean[0], " "],
        }
    lines = [
        (*file, line_number, text)
        for file, texts in files.items()
        for line_number, text in enumerate(texts, start=1)
    ]
    return rng.sample(lines, len(lines))
