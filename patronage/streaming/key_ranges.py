"""Data skipping for tables sorted by key, so that a batch reads only the key ranges it needs.

Parquet stores min/max statistics for every row group and page, and skips those that a filter rules
out. Both functions here only reduce I/O; neither affects results.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import aliased_columns
from patronage.functions.frames import scalar

# A page is the smallest unit a reader can skip, and holds 20,000 rows by default.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}
_MAX_RANGES = 64
# Bucketing expressions, from coarsest (a single bucket) to finest (one bucket per key).
_STRING_BUCKET_EXPRS = [f"left(key, {length})" for length in (*range(13), 16, 24)]
_NUMERIC_BUCKET_EXPRS = [
    "0L",
    *(f"shiftright(key, {bits})" for bits in (56, 48, 40, *range(32, -1, -4))),
]


def in_key_order(rows: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort by ``key`` so that ``filter_by_key_ranges`` can skip most rows."""
    return rows.repartitionByRange(key).sortWithinPartitions(key)


def filter_by_key_ranges(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter stored rows to at most about 64 ranges of ``key`` that cover all keys in the batch.

    HyperLogLog estimates only choose the granularity; the range bounds come from the actual keys.
    """
    bucket_exprs = (
        _STRING_BUCKET_EXPRS
        if (key, "string") in batch_df.dtypes
        else _NUMERIC_BUCKET_EXPRS
    )
    keys_df = batch_df.select(*aliased_columns(key=key)).dropna()
    count_exprs = (
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64({expr})))"
        for expr in bucket_exprs
    )
    bucket_counts = scalar(keys_df, f"array({', '.join(count_exprs)})")
    *_, finest_expr = (
        expr
        for expr, count in zip(bucket_exprs, bucket_counts, strict=True)
        if count <= _MAX_RANGES
    )
    bounds_df = keys_df.groupBy(*aliased_columns(cell=finest_expr)).agg(
        *aliased_columns(low="min(key)", high="max(key)")
    )
    predicates = [F.col(key).between(row.low, row.high) for row in bounds_df.collect()]
    return stored_df.filter(reduce(or_, predicates, F.lit(False)))
