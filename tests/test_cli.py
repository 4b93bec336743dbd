import pytest

from patronage.cli import main
from patronage.plans.catalogue import JOBS
from patronage.sources.schemas import FEED_SCHEMA
from patronage.sources.tables import get_extract_paths, get_table_path
from tests.shops import feed_row, ledger_row, write_table
from tests.support import assert_same_rows, get_expected_rows


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS) and all(descriptions.values())


def test_run_writes_report_output(store, awkward):
    args = ["run", "top_countries", "--data", awkward, "--output", store.root]
    assert main([*args, "--set", "reporting.top_countries=2"]) == 0
    top_two = [
        row
        for row in get_expected_rows(awkward, "top_countries")
        if row["country_rank"] <= 2
    ]
    assert_same_rows(store.read("top_countries"), top_two)


@pytest.mark.parametrize(
    ("arguments", "code", "message"),
    [
        (["revenue_tiers", "--strict"], 1, "unexplained"),
        (["null_profile", "--strict"], 2, "no strict mode"),
        (["null_profile", "--set", "colour=1"], 2, "no setting named colour"),
    ],
)
def test_exit_codes(spark, awkward, capsys, arguments, code, message):
    assert main(["run", *arguments, "--data", awkward]) == code
    assert message in capsys.readouterr().err


def test_refresh_then_rerun_then_audit(store, uniform, capsys):
    output_args = ["--output", store.root]
    refresh_args = [
        "refresh",
        *output_args,
        "--ledger",
        get_table_path(uniform, "invoice_lines"),
    ]
    for sheet, path in get_extract_paths(uniform).items():
        refresh_args += ["--extract", f"{sheet}={path}"]

    assert main([*refresh_args, "--until", "customers"]) == 0
    assert store.commit("customers") and not store.commit("buyers")
    assert main(refresh_args) == main(["audit", *output_args]) == 0

    store.write("segments", store.read("segments").filter("customer_id > 0"))
    assert main(["audit", *output_args]) == 1
    assert (
        main([*refresh_args, "--only", "segments"])
        == main(["audit", *output_args])
        == 0
    )

    capsys.readouterr()
    assert main(["superseded", *output_args]) == 0
    assert f"{store.root}/segments/_versions/2" in capsys.readouterr().out.split()


def test_follow_reads_one_file_per_batch(store, uniform, tmp_path):
    for file_number in (1, 2):
        row = feed_row(
            file_number,
            "2010-08-01",
            ledger_row("9", f"2010-0{6 + file_number}-01 10:00", 1),
        )
        write_table(tmp_path / "inbox" / f"{file_number}.parquet", [row], FEED_SCHEMA)
    follow_args = ["follow", "cohort_retention", "--inbox", str(tmp_path / "inbox")]
    follow_args += ["--output", store.root, "--files-per-batch", "1"]

    assert main(follow_args) == 2
    assert (
        main([*follow_args, "--ledger", get_table_path(uniform, "invoice_lines")]) == 0
    )

    retention_df = store.read("live_retention").select(
        "month_offset", "active_customers"
    )
    assert sorted(retention_df.collect()) == [(0, 64), (1, 1), (2, 1)]
    assert store.notes("active_months")["batch"] == 1
