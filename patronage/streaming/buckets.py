"""Hash bucketing for state tables, so that a batch reads only the buckets containing its keys.

A batch's customers are spread across the key space, so key range filters would prune nothing. Rows
are instead sorted by bucket into a few files with small pages, letting Parquet skip the pages of
other buckets. Partitioning by bucket would mean writing, listing and opening thousands of small
files per batch.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.frames import materialize_and_count

BUCKET_COLUMN = "bucket"
_NUM_BUCKETS = 4096
# Rows per Parquet page, the smallest unit a reader can skip.
_LEAST_ROWS = 512
_ROWS_PER_FILE = 100_000
_MAX_RANGES = 128


def in_buckets(rows: DataFrame, key: str) -> DataFrame:
    """Add a ``bucket`` column and sort by it, for writing with ``get_parquet_page_options``."""
    rows, row_count = materialize_and_count(rows.drop(BUCKET_COLUMN))
    num_files = min(row_count // _ROWS_PER_FILE + 1, _NUM_BUCKETS)
    return (
        rows.withColumn(BUCKET_COLUMN, _hash_bucket(key))
        .repartitionById(
            num_files, F.expr(f"int({BUCKET_COLUMN} * {num_files} DIV {_NUM_BUCKETS})")
        )
        .sortWithinPartitions(BUCKET_COLUMN)
    )


def get_parquet_page_options() -> dict[str, str]:
    """Return Parquet writer options that let readers skip individual buckets."""
    option_names = "parquet.page.row.count.limit", "parquet.page.size.row.check.min"
    return dict.fromkeys(option_names, str(_LEAST_ROWS))


def build_bucket_filter(batch_df: DataFrame, key: str) -> Column:
    """Build a predicate on ``bucket`` that matches every stored row whose key is in the batch.

    Parquet skips pages by range, so the predicate excludes the widest gaps between the batch's
    buckets. Evaluating many ranges per row costs more than reading the row, so this falls back to
    a full scan unless most buckets can be skipped.
    """
    bucket_ids = sorted(
        bucket_id
        for (bucket_id,) in batch_df.select(_hash_bucket(key)).distinct().collect()
    )
    gaps = [(low, high) for low, high in pairwise(bucket_ids) if high - low > 1]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = sorted(
        [
            *bucket_ids[:1],
            *(bound for gap in widest_gaps for bound in gap),
            *bucket_ids[-1:],
        ]
    )
    ranges = list(zip(bounds[::2], bounds[1::2]))
    if sum(high - low + 1 for low, high in ranges) > _NUM_BUCKETS // 2:
        return F.lit(True)
    predicates = [
        f"{BUCKET_COLUMN} >= {low} AND {BUCKET_COLUMN} <= {high}"
        for low, high in ranges
    ]
    return F.expr(" OR ".join(predicates) or "false")


def _hash_bucket(key: str) -> Column:
    return F.expr(f"int(pmod(xxhash64({key}), {_NUM_BUCKETS}))")
