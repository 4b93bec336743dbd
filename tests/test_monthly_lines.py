"""Tests that jobs write month-partitioned lines with concurrent writers, avoiding a per-task sort."""

import pytest
from pyspark.sql import DataFrameWriter

from patronage.plans.catalogue import JOBS

LINE_WRITING_JOBS = [
    "merge_feed_into_ledger",
    "classify_transactions",
    "revenue_tiers",
    "checked_refresh",
    "cohort_membership_audit",
    "resume_refresh",
    "stage_invariants",
    "full_refresh",
    "reconcile_chain",
]


class MonthlyWriteReached(Exception):
    """Raised to abort a job at its first month-partitioned write; carries the concurrent writer limit."""


@pytest.mark.parametrize("job", LINE_WRITING_JOBS)
def test_concurrent_writer_limit_covers_three_years_of_monthly_partitions(
    spark, uniform, monkeypatch, job
):
    original_partition_by = DataFrameWriter.partitionBy

    def abort_on_monthly_write(writer, columns):
        if columns == ["invoice_month"]:
            raise MonthlyWriteReached(
                int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            )
        return original_partition_by(writer, columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", abort_on_monthly_write)
    with pytest.raises(MonthlyWriteReached) as exc_info:
        JOBS[job](spark, uniform)
    assert exc_info.value.args[0] >= 36
