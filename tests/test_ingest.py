import csv
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from patronage import CheckFailed, SchemaError
from patronage.functions.frames import create_literal_table
from patronage.operators import ingest
from patronage.plans.ledger_jobs import load_extracts
from patronage.settings import DEFAULT_SETTINGS, ExtractSettings
from patronage.sources.extracts import read_extract
from patronage.sources.tables import get_extract_paths
from tests.support import assert_same_rows, index_by_key, get_expected_rows

SINGLE_SHEET_EXTRACTS = ExtractSettings(sheets=("only",))
VALID_ROW = {
    "invoice": "1",
    "stock_code": "10001",
    "description": "THING",
    "quantity": "1",
    "invoice_ts": "2010-03-04 10:15",
    "price": "1",
    "customer_id": "7",
    "country": "Home",
}
REJECTED = object()
# Deliberately malformed and edge-case cells, as (column, raw value, expected parsed value).
CELL_PARSING_CASES = [
    ("quantity", " +012.00 ", 12),
    ("quantity", "-9223372036854775808", -(2**63)),
    ("quantity", "0" * 60 + "5", 5),
    *(
        ("quantity", text, REJECTED)
        for text in ("1.5", "5.", "1e3", "\t5", "5\n", "٣", " ", None)
    ),
    ("quantity", "9223372036854775808", REJECTED),
    ("price", "0.00005", Decimal("0.0001")),
    ("price", "-0.00005", Decimal("-0.0001")),
    ("price", "0.00004" + "9" * 60, 0),
    ("price", "0" * 60 + "2.5", Decimal("2.5")),
    ("price", "99999999999999.99994", Decimal("99999999999999.9999")),
    *(
        ("price", text, REJECTED)
        for text in ("99999999999999.99995", ".5", "1.2.5", "1e2", "nan")
    ),
    ("invoice_ts", " 2012-02-29 23:59:59 ", datetime(2012, 2, 29, 23, 59, 59)),
    ("invoice_ts", "2010-10-17 00:30", datetime(2010, 10, 17, 0, 30)),
    *(
        ("invoice_ts", text, REJECTED)
        for text in (
            "2011-02-29 10:00",
            "2010-03-04 10:15:60",
            "2010-03-04T10:15",
            "2010-03-04",
        )
    ),
    ("customer_id", "700123.0", 700123),
    ("customer_id", "nan", None),
    ("customer_id", " nan", REJECTED),
    ("invoice", "nan", REJECTED),
    ("stock_code", " NaN ", " NaN "),
    ("country", "", None),
]


def make_extract_df(spark, rows: list[dict]):
    schema = ", ".join(f"`{name}` string" for name in rows[0])
    return create_literal_table(spark, [tuple(row.values()) for row in rows], schema)


def test_each_cell_is_parsed_or_rejected(spark):
    rows = [
        VALID_ROW | {name: text, "description": str(i)}
        for i, (name, text, _) in enumerate(CELL_PARSING_CASES)
    ]

    ledger_df, rejects_df = ingest.split_extracts(
        {"only": make_extract_df(spark, rows)}, SINGLE_SHEET_EXTRACTS
    )

    accepted = index_by_key(ledger_df, "description")
    rejected = index_by_key(rejects_df, "description")
    assert len(accepted) + len(rejected) == len(CELL_PARSING_CASES)
    for i, (column, text, expected) in enumerate(CELL_PARSING_CASES):
        if expected is REJECTED:
            assert (rejected[str(i)]["faults"], rejected[str(i)][column]) == (
                column,
                text,
            )
        else:
            assert accepted[str(i)][column] == expected


def test_all_invalid_columns_are_reported_and_extra_columns_pass_through(spark):
    valid_row = VALID_ROW | {"till.no": "nan"}
    rows = [valid_row, dict.fromkeys(valid_row, "") | {"customer_id": "x"}]
    ledger_df, rejects_df = ingest.split_extracts(
        {"only": make_extract_df(spark, rows)}, SINGLE_SHEET_EXTRACTS
    )
    assert ledger_df.first()["till.no"] == "nan"
    assert (
        rejects_df.first().faults
        == "invoice,stock_code,quantity,invoice_ts,price,customer_id"
    )


def test_missing_column_fails_load_but_not_column_report(spark):
    extracts = {
        "only": make_extract_df(spark, [VALID_ROW]).withColumnRenamed("price", "Price")
    }
    with pytest.raises(SchemaError, match="extract only lacks price"):
        ingest.split_extracts(extracts, SINGLE_SHEET_EXTRACTS)
    report = index_by_key(ingest.build_column_report(extracts), "column_name")
    assert tuple(report["price"].values()) == (
        "only",
        "price",
        True,
        False,
        None,
        False,
    )
    assert tuple(report["Price"].values()) == ("only", "Price", False, True, 0, False)


def test_missing_sheet_fails_before_any_write(store, awkward):
    with pytest.raises(SchemaError, match="expected the extracts"):
        load_extracts(store, {"2009-2010": get_extract_paths(awkward)["2009-2010"]})
    assert not store.files.exists(store.root)


def test_failed_strict_load_writes_only_quarantine_table(store, awkward):
    with pytest.raises(CheckFailed, match="cannot be loaded"):
        load_extracts(store, get_extract_paths(awkward), strict=True)
    assert store.commit("ledger") is None
    assert_same_rows(
        store.read("rejects"), get_expected_rows(awkward, "ingest_rejects")
    )


def test_csv_load_matches_parquet_and_overwrites_previous_load(
    store, sample, uniform, tmp_path
):
    csv_paths = {}
    for sheet, parquet_path in get_extract_paths(sample).items():
        extract_table = pq.read_table(parquet_path)
        csv_paths[sheet] = str(tmp_path / f"{sheet}.csv")
        with open(csv_paths[sheet], "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, extract_table.column_names)
            writer.writeheader()
            writer.writerows(extract_table.to_pylist())

    load_extracts(store, get_extract_paths(uniform), strict=True)
    load_extracts(store, csv_paths)

    assert_same_rows(store.read("ledger"), get_expected_rows(sample, "ingest_ledger"))
    assert store.read("rejects").count() == len(
        get_expected_rows(sample, "ingest_rejects")
    )


@pytest.mark.parametrize("description", ['"a ""b"", c"', '"a\nb"', '12" RULER'])
def test_csv_rows_with_wrong_field_count_are_quarantined(store, tmp_path, description):
    # Deliberately malformed rows: a decimal comma, an unquoted comma and a truncated row.
    malformed_rows = [
        "2,10001,x,1,2010-01-01 10:00,2,55,700123,France",
        "3,10001,x,1,2010-01-01 10:00,2.55,700123,Korea, Republic of",
        "4,10001,x,1,2010-01-01 10:00,2.55",
    ]
    valid_row = f"1,10001,{description},1,2010-01-01 10:00,2.55,,"
    (tmp_path / "only.csv").write_text(
        "\n".join([",".join(VALID_ROW), valid_row, *malformed_rows])
    )
    load_args = (
        store,
        {"only": str(tmp_path / "only.csv")},
        replace(DEFAULT_SETTINGS, extracts=SINGLE_SHEET_EXTRACTS),
    )

    with pytest.raises(CheckFailed, match="3 rows cannot be loaded"):
        load_extracts(*load_args, strict=True)
    ledger_df = load_extracts(*load_args)

    assert [row.invoice for row in ledger_df.collect()] == ["1"]
    assert ledger_df.columns == [*VALID_ROW, "source_sheet"]
    rejected_rows = store.read("rejects").select("malformed_row", "faults").collect()
    assert sorted(rejected_rows) == [(row, "row_width") for row in malformed_rows]


def test_csv_is_split_into_partitions_unless_multiline(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    for name, last_row, expected_partitions in (
        ("plain", '1,12" RULER', 5),
        ("broken", '1,"a\nb"', 1),
    ):
        path = tmp_path / f"{name}.csv"
        path.write_text(
            "\n".join(["invoice,description", *['1,"a ""b"", c"'] * 300, last_row])
        )
        extract_df = read_extract(session, str(path), SINGLE_SHEET_EXTRACTS)
        assert (extract_df.rdd.getNumPartitions(), extract_df.count()) == (
            expected_partitions,
            301,
        )
