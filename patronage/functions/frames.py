"""DataFrame helpers for checkpointing, lookup joins and reshaping small report tables."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.functions.columns import aliased_columns
from patronage.session import get_shared_dir

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_SALTED_KEYS = 1000
_SALTS = 1024
# Fraction of rows sampled to detect hot keys. Affects partition balance, not results.
_PROBED_SHARE = 0.001
_FILTER_WORDS = 4
_COUNTED_PER_TASK = 500_000


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def with_observation(
    df: DataFrame, **aggregates: str | Column
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame with an ``Observation`` of metrics collected during its first action."""
    observation = Observation()
    return df.observe(observation, *aliased_columns(**aggregates)), observation


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count, without an extra scan."""
    df, observation = with_observation(df, rows="count(*)")
    return materialize(df), observation.get["rows"]


def scalar(df: DataFrame, aggregate: str | Column) -> Any:
    """Return the value of a single aggregate over the whole DataFrame."""
    return df.agg(*aliased_columns(value=aggregate)).collect()[0].value


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from local rows.

    Using Arrow embeds the data in the query plan, so reading it does not start a Python worker.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def coalesce_report(aggregated_df: DataFrame) -> DataFrame:
    """Coalesce a small aggregate, bounded in size by the calendar or settings, to one partition.

    Downstream percentages, running totals and regroupings then need no further shuffle. A single
    task merges the partial aggregates, so use this for counts and sums rather than sketches.
    """
    return aggregated_df.coalesce(1)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row."""
    df = union_by_name(single_row_dfs)
    return df.agg(
        *aliased_columns(**{name: f"any_value({name}, true)" for name in df.columns})
    )


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Return a partition count that bounds the rows per task and uses every core.

    This triggers a row count, which is cheap if the inputs are materialized.
    """
    union_df = union_by_name(df.select() for df in dfs)
    min_partitions = union_df.count() // _COUNTED_PER_TASK + 1
    return max(min_partitions, union_df.sparkSession.sparkContext.defaultParallelism)


def count_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count the rows per key as ``copies``, optimized for mostly unique keys.

    With a plain ``groupBy``, partial aggregation would hold nearly every row a task reads. Instead,
    rows are first repartitioned by key, with a partition count based on the estimated row count.
    Only hot keys large enough to fill a task are pre-aggregated before the shuffle.
    """
    rows, key_hash, aggregates = (
        rows.select(*key),
        F.xxhash64(*key),
        aliased_columns(copies="count(*)"),
    )
    sample_counts = materialize(
        rows.sample(_PROBED_SHARE, seed=0).groupBy(key_hash.alias("key")).count()
    )
    samples_per_task = _COUNTED_PER_TASK * _PROBED_SHARE
    min_partitions = (
        int(scalar(sample_counts, "nvl(sum(count), 0)") / samples_per_task) + 1
    )
    num_partitions = max(
        min_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    hot_keys = (
        sample_counts.where(F.col("count") >= samples_per_task)
        .orderBy(F.desc("count"))
        .take(_SALTED_KEYS)
    )
    is_hot_key = key_hash.isin([row.key for row in hot_keys])
    non_skewed_df = rows.where(~is_hot_key).repartition(num_partitions, *key)
    return union_by_name(
        df.groupBy(*key).agg(*aggregates)
        for df in (non_skewed_df, rows.where(is_hot_key))
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table on a potentially skewed key, such as country.

    The lookup is materialized, and broadcast if its estimated size is small enough. Otherwise hot
    keys are salted with the input partition id, which also spreads fully identical rows. Semi joins
    first apply a Bloom filter to avoid shuffling most unmatched rows. The join key must have the
    same types on both sides.
    """
    lookup_df = materialize(lookup_df)
    if _estimate_hash_table_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), list(on), how)
    key_hash = F.xxhash64(*on)
    sample_counts = (
        rows.sample(_PROBED_SHARE, seed=0).groupBy(key_hash.alias("key")).count()
    )
    hot_keys = [
        row.key for row in sample_counts.orderBy(F.desc("count")).take(_SALTED_KEYS)
    ]
    if how == "left_semi":
        rows = _bloom_prefilter(rows, lookup_df, key_hash)
    num_salts = F.when(key_hash.isin(hot_keys), _SALTS).otherwise(1)
    salted_df = rows.withColumn("salt", F.pmod(F.spark_partition_id(), num_salts))
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "salt"], how).drop("salt")


def _bloom_prefilter(
    rows: DataFrame, lookup_df: DataFrame, key_hash: Column
) -> DataFrame:
    """Prefilter rows with a size-bounded Bloom filter on the lookup keys; false positives remain.

    Each hash selects one row (slot) of the filter and one bit in each word of that row.
    """
    num_slots = max(MAX_BROADCAST_BYTES // (32 + 16 * (1 + _FILTER_WORDS)), 1)
    slot = F.shiftrightunsigned(key_hash, 6 * _FILTER_WORDS) % num_slots
    offsets = [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_FILTER_WORDS)
    ]
    masks = [F.call_function("shiftleft", F.expr("1L"), offset) for offset in offsets]
    bloom_df = lookup_df.groupBy(slot.alias("_slot")).agg(
        *(F.bit_or(mask).alias(f"_word{n}") for n, mask in enumerate(masks))
    )
    bit_checks = [
        F.col(f"_word{n}").bitwiseAND(mask) != 0 for n, mask in enumerate(masks)
    ]
    return rows.join(
        F.broadcast(bloom_df), [slot == F.col("_slot"), *bit_checks], "left_semi"
    )


def _estimate_hash_table_bytes(df: DataFrame) -> int:
    """Estimate the join hash table size, in bytes, of a DataFrame without nested columns."""
    string_sizes = [
        f"nvl(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_size = " + ".join([f"32 + 16 * {len(df.columns)}", *string_sizes])
    return scalar(df, f"nvl(sum({row_size}), 0)")


def fill_missing_keys(
    report_df: DataFrame, key_schema: str, keys: Iterable, zero: Sequence[str] = ()
) -> DataFrame:
    """Return one report row for each of ``keys``, including keys with no data.

    Added rows contain 0 in the ``zero`` columns and null elsewhere. The report has at most one row
    per key, which bounds the broadcast size.
    """
    rows = [key if isinstance(key, tuple) else (key,) for key in keys]
    keys_df = create_literal_table(report_df.sparkSession, rows, key_schema)
    join_keys = [name for name in keys_df.columns if name in report_df.columns]
    joined_df = keys_df.join(F.broadcast(report_df), join_keys, "left")
    return joined_df.withColumns(
        {name: F.expr(f"coalesce({name}, 0)") for name in zero}
    )


def complete_crosstab(cells: DataFrame, row: str, column: str) -> DataFrame:
    """Fill the missing row and column combinations of a small long-format crosstab with 0."""
    measures = [name for name in cells.columns if name not in (row, column)]
    cell_map = f"map_from_entries(collect_list(struct({column}, struct({', '.join(measures)}))))"
    return (
        coalesce_report(cells)
        .select("*", *aliased_columns(labels=f"collect_set({column}) OVER ()"))
        .groupBy(row)
        .agg(*aliased_columns(labels="first(labels)", cell=cell_map))
        .select(row, "cell", F.explode("labels").alias(column))
        .select(
            row,
            column,
            *aliased_columns(
                **{m: f"coalesce(cell[{column}].{m}, 0)" for m in measures}
            ),
        )
    )
