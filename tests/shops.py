"""Builders for small test datasets. All rows are synthetic, and many are deliberately malformed."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from patronage.functions.frames import create_literal_table
from patronage.operators.transactions import classify_lines
from patronage.sources import schemas

SCENARIOS = [
    (1, 0.2, Decimal(5)),
    (2, 0.2, Decimal(5)),
    (3, 0.0, Decimal("0.35")),
    (4, 0.02, Decimal(0)),
    (5, 1.5, Decimal(-1)),
]
RULE_SETS = [
    (9, "spend", None, None, None, None, 3, None, "Middle"),
    (2, "spend", None, None, None, None, 5, 99, "Top"),
    (3, "Spend", 4, 2, None, None, None, None, "Never"),
    (4, "it's odd", -1, 2, 2, None, None, None, "Drifting \\ 'away'"),
    (-5, "it's odd", 1, 1, None, None, None, None, ""),
]
EXPECTATIONS = [
    (1, "raw_rows", 0.0, None),
    (2, "raw_missing_customerid_pct", 10.0, 50.0),
    (3, "segments_count", 7.0, 1.0),
    (4, "segments_count", 7.0, 1.5),
    (5, "Raw_Rows", 0.0, 1e9),
    (6, "customers_total", 400.0, 100.0),
    (7, "rfm_valid_population", 0.0, 0.0),
    (8, "champions_count", 0.0, None),
    (9, "total_historical_revenue", 0.0, 1e12),
    (10, "revenue_at_risk_winsorized", 0.0, None),
]


def ledger_row(
    invoice: str,
    invoice_ts: str | datetime,
    customer_id: int | None,
    quantity: int = 1,
    price: str | int = 10,
    code: str = "10001",
    country: str | None = "Home",
    description: str | None = "THING",
) -> tuple:
    """Build a ledger row, deriving the source sheet from the invoice timestamp."""
    timestamp = (
        datetime.fromisoformat(invoice_ts)
        if isinstance(invoice_ts, str)
        else invoice_ts
    )
    sheet = "2009-2010" if timestamp < datetime(2010, 12, 1) else "2010-2011"
    return (
        invoice,
        code,
        description,
        quantity,
        timestamp,
        Decimal(price),
        customer_id,
        country,
        sheet,
    )


def feed_row(line_id: int, posted_at: str | datetime, row: tuple) -> tuple:
    """Convert a ledger row to the feed schema."""
    return (
        line_id,
        datetime.fromisoformat(posted_at) if isinstance(posted_at, str) else posted_at,
        *row[:8],
    )


def make_ledger_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_literal_table(spark, rows, schemas.LEDGER_SCHEMA)


def make_classified_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return classify_lines(make_ledger_df(spark, rows))


def write_table(path: Path, rows: list[tuple], schema) -> None:
    schema = schema if isinstance(schema, pa.Schema) else to_arrow_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_shop(
    data_dir: Path, ledger: list[tuple], feed=(), first_year=(), second_year=()
) -> str:
    """Write a dataset. Extracts have eight string columns; the second year adds `order_channel`."""
    string_fields = [(name, pa.string()) for name in schemas.LINE_SCHEMA.names]
    tables = {
        "invoice_lines": (ledger, schemas.LEDGER_SCHEMA),
        "invoice_feed": (feed, schemas.FEED_SCHEMA),
        "extract_first_year": (first_year, pa.schema(string_fields)),
        "extract_second_year": (
            [row[::-1] for row in second_year],
            pa.schema([*string_fields, ("order_channel", pa.string())][::-1]),
        ),
        "campaign_scenarios": (SCENARIOS, schemas.SCENARIOS_SCHEMA),
        "segment_rule_sets": (RULE_SETS, schemas.RULE_SETS_SCHEMA),
        "audit_expectations": (EXPECTATIONS, schemas.EXPECTATIONS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        write_table(data_dir / f"{name}.parquet", rows, schema)
    return str(data_dir)


def generate_typical_lines(n_customers: int, seed: int = 1) -> list[tuple]:
    """Simulate customers who purchase at individual rates until churn, with occasional returns."""
    rng = random.Random(seed)
    start = datetime(2009, 12, 1)
    end = datetime(2011, 12, 9, 18)
    rows = []
    for customer_id in range(1000, 1000 + n_customers):
        purchase_rate = rng.gammavariate(1.2, 1 / 60)
        churn_probability = rng.betavariate(0.6, 2.5)
        price_scale = 60 / rng.gammavariate(4, 1)
        country = rng.choices(
            ["Home", "Élm", "home ", "Isle", None], [60, 20, 15, 4, 1]
        )[0]
        invoice_ts = start + timedelta(minutes=rng.randrange(700 * 1440))
        while invoice_ts < end:
            invoice = str(500_000 + len(rows))
            for _ in range(rng.randint(1, 3)):
                price = f"{0.5 + rng.gammavariate(3, price_scale / 3):.1f}"
                quantity = rng.randint(1, 4)
                code = f"1000{rng.randrange(4)}"
                rows.append(
                    ledger_row(
                        invoice, invoice_ts, customer_id, quantity, price, code, country
                    )
                )
                if rng.random() < 0.06:
                    return_ts = min(end, invoice_ts + timedelta(days=rng.randrange(40)))
                    rows.append(
                        ledger_row(
                            f"C{invoice}",
                            return_ts,
                            customer_id,
                            -quantity,
                            price,
                            code,
                            country,
                        )
                    )
            if rng.random() < churn_probability:
                break
            invoice_ts += timedelta(
                minutes=1 + int(min(rng.expovariate(purchase_rate), 1000) * 1440)
            )
    return rows


EDGE_CASE_LINES = [
    # One invoice spanning three months and two customers, with anonymous and zero-price lines.
    ledger_row("1", "2010-01-31 23:59", 1),
    ledger_row("1", "2010-02-01 00:00", 1, country="Élm"),
    ledger_row("1", "2010-05-01 00:00", 1, price=0, country=None),
    ledger_row("1", "2010-02-01 00:00", 2, country=None),
    ledger_row("1", "2010-02-01 00:00", None),
    # Fee lines determine this customer's country; ties are broken by the lowest code point.
    ledger_row("2", "2010-03-01 10:00", 3, country="Zed"),
    *[
        ledger_row("2", "2010-03-01 10:00", 3, code="POST", country=name)
        for name in ("😀", "～") * 2
    ],
    # Customers with only a zero-price line, a return or a fee, or with zero or negative net value.
    ledger_row("3", "2010-03-02 10:00", 4, price=0),
    ledger_row("C4", "2010-03-02 10:00", 5, -2),
    ledger_row("5", "2010-03-02 10:00", 6, code="DOT", description=None),
    ledger_row("6", "2010-03-03 10:00", 7, 5),
    ledger_row("C7", "2010-03-03 10:00", 7, -5),
    ledger_row("C8", "2010-01-03 10:00", 8, -1, 900, code="M"),
    ledger_row("9", "2010-03-03 10:00", 8),
    # Sales at and just after both midnight cutoffs.
    ledger_row("10", "2011-06-30 00:00", 9),
    ledger_row("11", "2011-06-30 00:00:00.000001", 10),
    ledger_row("12", "2011-06-30 00:01", 9),
    ledger_row("13", "2011-12-09 00:00", 9),
    ledger_row("14", "2011-12-09 00:01", 9),
    # Signs, invoice prefixes and stock codes that nearly match a classification rule.
    ledger_row("C15", "2010-04-01 10:00", 9, 3),
    ledger_row("c16", "2010-04-01 10:00", 9, -3),
    ledger_row("", "2010-04-01 10:00", 0, code=""),
    ledger_row("17", "2010-04-01 10:00", -7, 0),
    ledger_row("18", "2010-04-01 10:00", -7, code="POST "),
    ledger_row(
        "19", "2010-04-01 10:00", 2**63 - 1, code="12345\n", description='a "b",\n\\c'
    ),
    ledger_row("A20", "2010-04-02 10:00", None, 1, -50, code="B"),
    ledger_row("21", "2010-04-02 10:00", None, -9, 0),
    ledger_row("22", "2010-04-02 10:00", None, 9, 0),
    ledger_row("23", "2010-04-03 10:00", 11, 80_000, "2500.0001"),
    ledger_row("C24", "2010-04-03 10:05", 11, -80_000, "2500.0001"),
    # The ledger ends with an anonymous fee, after a month with no lines.
    ledger_row("25", "2012-02-29 23:59", None, code="AMAZONFEE"),
]

INVALID_CELLS = {
    "invoice": [None, "", "nan", " nan"],
    "stock_code": [None, "nan", "NaN"],
    "description": [None, "", "nan", " "],
    "quantity": [
        None,
        " ",
        "1.5",
        "1e3",
        "+7",
        " 007.00 ",
        "5.",
        "٣",
        str(2**63),
        "5\n",
    ],
    "invoice_ts": [
        "2010-02-30 10:00",
        "2010-3-4 10:00",
        "2010-03-04 24:00",
        " 2010-03-04 10:15 ",
    ],
    "price": [
        "nan",
        "2,45",
        ".5",
        "0.00005",
        "-0.00005",
        "2.94999999999",
        "99999999999999.99995",
    ],
    "customer_id": [None, "", "nan", "guest", "1000.5", " 1000.0 ", "-0"],
}


def to_extract_row(
    row: tuple, id_suffix: str = "", time_format: str = "%Y-%m-%d %H:%M"
) -> tuple:
    """Format a ledger row as a raw extract row of strings."""
    invoice, code, description, quantity, invoice_ts, price, customer_id, country, _ = (
        row
    )
    raw_customer_id = "nan" if customer_id is None else f"{customer_id}{id_suffix}"
    raw_invoice_ts = invoice_ts.strftime(time_format)
    return (
        invoice,
        code,
        description,
        str(quantity),
        raw_invoice_ts,
        str(price),
        raw_customer_id,
        country,
    )


def write_edge_case_shop(data_dir: Path) -> str:
    """Write typical lines, all edge cases, and a hot-key customer with a third of all lines."""
    rng = random.Random(2)
    ledger = generate_typical_lines(420) + EDGE_CASE_LINES
    for index in range(len(ledger) // 2):
        invoice_ts = datetime(2010, 1, 5, 9) + timedelta(days=rng.randrange(690))
        prefix, sign = rng.choices([("", 1), ("C", -1)], [4, 1])[0]
        ledger.append(
            ledger_row(
                f"{prefix}9{index // 3}", invoice_ts, 77, sign, rng.randint(9, 11)
            )
        )
    ledger += rng.sample(ledger, 60) + [EDGE_CASE_LINES[4][:8] + ("2010-2011",)]
    rng.shuffle(ledger)

    recent_rows = [
        (
            f"{row[0]}0",
            *row[1:4],
            datetime(2012, 3, 1) + timedelta(hours=5 * i),
            *row[5:],
        )
        for i, row in enumerate(rng.sample(ledger, 250))
    ]
    late_rows = [
        *rng.sample(ledger, 20),
        ledger_row("30", "2009-10-05 10:00", 1003),
        ledger_row("31", "2011-01-05 10:00", 6, country="Isle"),
        ledger_row("1", "2010-02-02 10:00", 1, country="Élm"),
    ]
    feed = [
        feed_row(i, max(r[4], datetime(2012, 4, 2)), r)
        for i, r in enumerate(recent_rows + late_rows)
    ]
    feed += [
        feed_row(-1, "2012-02-01 08:00", ledger_row("32", "2012-03-05 10:00", 5000))
    ]
    feed += rng.choices(feed, k=40)

    branch_rows = generate_typical_lines(60, seed=3)
    first_year = [
        to_extract_row(r, ".0", "%Y-%m-%d %H:%M:%S")
        for r in branch_rows
        if r[8] == "2009-2010"
    ]
    valid_record = dict(
        zip(schemas.LINE_SCHEMA.names, to_extract_row(branch_rows[0]), strict=True)
    )
    malformed_rows = [
        tuple((valid_record | {c: cell}).values())
        for c in INVALID_CELLS
        for cell in INVALID_CELLS[c]
    ]
    second_year = [
        to_extract_row(row) for row in branch_rows if row[8] == "2010-2011"
    ] + malformed_rows
    second_year_with_channel = [
        (*row, rng.choice(["web", "nan", "", None])) for row in second_year
    ]
    return write_shop(
        data_dir,
        ledger,
        feed,
        [*first_year, *malformed_rows, (None,) * 8],
        second_year_with_channel,
    )


def write_uniform_shop(data_dir: Path) -> str:
    """Write customers with identical purchases, so all bin edges are equal and all ranks tie."""
    ledger = [
        ledger_row(str(n), "2010-06-15 10:00", n, country="AB"[n % 2])
        for n in range(64)
    ]
    return write_shop(
        data_dir,
        ledger,
        [feed_row(1, "2010-06-15", ledger[0])],
        [to_extract_row(ledger[0])],
    )


def write_empty_shop(data_dir: Path) -> str:
    """Write a dataset with empty ledger, feed and extract tables."""
    return write_shop(data_dir, [])


def copy_parts(
    source_dir: str, target_dir: Path, parts: range, table_name: str
) -> None:
    """Split a table into three parts and write each selected part to its own Parquet file."""
    rows = pq.read_table(f"{source_dir}/{table_name}.parquet")
    table_dir = target_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for part in parts:
        pq.write_table(rows[part::3], table_dir / f"part [{part}].parquet")
