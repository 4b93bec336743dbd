import time
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patronage.functions.frames import create_literal_table
from patronage.session import get_shared_dir
from patronage.sources import store as store_module
from patronage.sources.store import StageStore


@pytest.fixture
def table(spark):
    return lambda *rows: create_literal_table(spark, rows, "id int, label string")


def test_write_can_overwrite_its_source_table(store, table):
    original_df = store.write("things", table((1, "a"), (2, "b")))
    store.write("things", original_df.filter("id = 2"))
    assert store.read("things").collect() == [(2, "b")]
    assert original_df.count() == 2, "a reader of the old version is not disturbed"
    assert store.superseded() == [f"{store.root}/things/_versions/1"]


def test_failed_write_preserves_previous_version(store, table):
    def failing_check(_):
        raise ValueError("refused")

    with pytest.raises(ValueError, match="refused"):
        store.write("things", table((0, "never")), check=failing_check)
    with pytest.raises(FileNotFoundError):
        store.read("things")

    store.write("things", table((1, "a")), notes={"made": "first"})
    with pytest.raises(ValueError, match="refused"):
        store.write("things", table((2, "never")), check=failing_check)
    store.add("things", table((3, "c")))
    assert sorted(store.read("things").collect()) == [(1, "a"), (3, "c")]
    assert store.notes("things") == {"made": "first"}


def test_partitioned_table_preserves_schema_even_when_empty(spark, store):
    schema = "month date, id int"
    assert (
        store.write(
            "t", create_literal_table(spark, [], schema), partition_by=["month"]
        ).count()
        == 0
    )
    for day in (1, 2):
        store.add("t", create_literal_table(spark, [(date(2020, day, 1), day)], schema))
    stored_df = store.read("t")
    assert stored_df.dtypes == [("month", "date"), ("id", "int")]
    assert sorted(stored_df.collect()) == [(date(2020, 1, 1), 1), (date(2020, 2, 1), 2)]


@pytest.mark.parametrize("key", [["id"], []])
def test_compaction_preserves_upserted_and_appended_rows(
    store, table, monkeypatch, key
):
    monkeypatch.setattr(store_module, "_FOLD_EVERY", 2)
    rows = [(0, "base"), (9, "base")]
    store.write("things", table(*rows), key=key)
    for step in range(6):
        rows.append((step % 4, f"step {step}"))
        store.add("things", table(rows[-1]))
        stored_df = store.read("things")
        assert rows[-1] in store.read_newest("things").collect()
        assert sorted(stored_df.collect()) == sorted(
            dict(rows).items() if key else rows
        )
        assert len(store.commit("things").versions) == 1 + (step + 1).bit_count()


def test_default_root_is_unique_and_under_shared_dir(spark):
    first = StageStore(spark)
    second = StageStore(spark)
    assert first.root != second.root
    assert first.root.startswith(get_shared_dir(spark))


def test_external_readers_get_current_version_or_fail(spark, store, table):
    for label in ("old", "new"):
        store.write("things", table((1, label)))
    table_dir = Path(store.path("things"))

    (current_path,) = (
        str(table_dir / name) for name in (table_dir / "CURRENT").read_text().split()
    )

    assert spark.read.parquet(current_path).collect() == [(1, "new")]
    assert pq.read_table(current_path).to_pylist() == [{"id": 1, "label": "new"}]
    for read in (spark.read.parquet, pq.read_table):
        with pytest.raises(Exception, match="CURRENT"):
            read(str(table_dir))


def test_partition_files_are_written_before_task_input_is_exhausted(spark, store):
    table_dir = Path(store.path("things"))

    def emit_rows_then_file_count(_):
        for _ in range(20):
            yield pa.record_batch({"month": [1, 2, 3] * 5000, "files": [0] * 15_000})
        deadline = time.monotonic() + 30
        while (
            num_files := len(list(table_dir.rglob("*.parquet")))
        ) < 3 and time.monotonic() < deadline:
            time.sleep(0.1)
        yield pa.record_batch({"month": [1], "files": [num_files]})

    df = spark.range(0, 1, 1, 1).mapInArrow(
        emit_rows_then_file_count, "month long, files long"
    )
    stored_df = store.write("things", df, partition_by=["month"])
    assert stored_df.selectExpr("count(*)", "max(files)").first() == (300_001, 3)


def test_write_handles_more_partitions_than_concurrent_writers(spark, store):
    df = spark.range(0, 300, 1, 1).selectExpr("id", "id % 60 AS month")
    stored_df = store.write("things", df, partition_by=["month"])
    assert sorted(stored_df.collect()) == df.collect()


@pytest.mark.parametrize("chosen, used", [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_partitioned_tables_default_to_zstd_compression(spark, tmp_path, chosen, used):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    df = session.range(0, 10, 1, 1).selectExpr("id", "1 AS month")
    StageStore(session, str(tmp_path)).write("things", df, partition_by=["month"])
    (file,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == used
