"""Helpers for running NumPy code on size-bounded chunks and checkpointing the results."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.functions.columns import aliased_columns
from patronage.functions.frames import materialize
from patronage.llm import ragged
from patronage.session import get_shared_dir
from patronage.sources.files import HadoopFileSystem

Columns = dict[str, Any]

CHUNK_SETTING = "spark.patronage.chunkBytes"
_FAN_IN = 64
_SALTS = 64
_SALTED_KEYS = 1024
_ARCHIVE = "patronage-code.zip"
_ship_code_lock = threading.Lock()


def get_chunk_bytes(spark: SparkSession) -> int:
    """Return the configured number of text bytes a task processes at once (4 MB by default).

    A task needs about 60 times this much memory. Buckets are twice the chunk size, so raising it
    on large executors gives a very large shuffle fewer, larger blocks.
    """
    return int(spark.conf.get(CHUNK_SETTING, str(4 << 20)))


def bucket_count(spark: SparkSession, volume: float) -> int:
    """Return the number of buckets for ``volume`` bytes, at least enough to keep all cores busy."""
    return max(
        int(volume / get_chunk_bytes(spark) / 2) + 1,
        4 * spark.sparkContext.defaultParallelism,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    chunk_bytes: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each partition, split into chunks of at most ``chunk_bytes`` plus one row.

    ``func`` yields dicts that map column names to Arrow arrays, NumPy arrays or lists.
    """
    _ship_code(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema, chunk_bytes = to_arrow_schema(schema), chunk_bytes or get_chunk_bytes(
        df.sparkSession
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_batch(batch, chunk_bytes)
        ):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    chunk_bytes: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each chunk independently."""
    return map_partitions(df, lambda chunks: map(func, chunks), schema, chunk_bytes)


def map_groups(
    df: DataFrame,
    func: Callable[[Any, Iterator[tuple]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Stream each group to ``func(key, rows)`` without loading the whole group into memory.

    ``df`` must be partitioned and sorted by its first column, the grouping key. Each row is a tuple
    of the remaining columns.
    """

    def process_groups(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        columns = ([column.to_pylist() for column in chunk.columns] for chunk in chunks)
        rows = (row for chunk in columns for row in zip(*chunk, strict=True))
        for key, group in groupby(rows, itemgetter(0)):
            yield from func(key, (row[1:] for row in group))

    return map_partitions(df, process_groups, schema)


def repartition_by_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """Distribute buckets evenly across partitions, by a ``bucket`` column in ``[0, buckets)``.

    With only a few large keys per task, hash partitioning would cause skew, leaving some tasks with
    three times the work of others.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        buckets, max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )
    return df.repartitionById(num_partitions, F.expr(f"int(bucket % {num_partitions})"))


def sum_over_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    chunk_bytes: int | None = None,
) -> np.ndarray:
    """Sum one vector per chunk with a tree aggregation, so only the total reaches the driver."""

    def sum_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = sum(map(func, chunks), np.zeros(size))
        if total.any():
            yield {"vector": [total.tobytes()]}

    def sum_vectors(rows: Iterable[tuple]) -> np.ndarray:
        return sum((np.frombuffer(row[-1]) for row in rows), np.zeros(size))

    partial_sums = map_partitions(df, sum_partition, "vector binary", chunk_bytes)
    partial_sums = partial_sums.select(F.spark_partition_id().alias("branch"), "vector")
    num_branches = df.rdd.getNumPartitions()
    while num_branches > 1:
        num_branches = -(-num_branches // _FAN_IN)
        regrouped_df = partial_sums.withColumn(
            "branch", F.expr(f"int(branch DIV {_FAN_IN})")
        )
        partial_sums = map_groups(
            regrouped_df.repartitionById(num_branches, "branch").sortWithinPartitions(
                "branch"
            ),
            lambda branch, rows: [
                {"branch": [branch], "vector": [sum_vectors(rows).tobytes()]}
            ],
            "branch long, vector binary",
        )
    return sum_vectors(partial_sums.collect())


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and clean up its upstream shuffle files.

    A multi-step job then only needs disk space for its largest shuffle rather than for all of them.
    """
    checkpointed_df = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory as Parquet and read it back, for iterative jobs.

    A regular checkpoint retains Spark's size estimate, which every join multiplies. After a dozen
    iterations the estimate has so many digits that query planning stalls. Reading from Parquet
    resets it to the actual file size.
    """
    path = f"{get_shared_dir(df.sparkSession)}/round-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread: str,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size, salting hot keys to avoid skew.

    Rows with the most frequent keys are salted by the expression ``spread``, and only the lookup
    rows for those keys are replicated. Hot keys are found by scanning ``counted``, which defaults
    to ``rows``.
    """
    num_salts = max(
        _SALTS, 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    key_counts = (
        (counted or rows).groupBy(*aliased_columns(key=f"xxhash64({key})")).count()
    )
    top_keys = (
        key_counts.where(f"count >= {2 * num_salts}")
        .orderBy(F.desc("count"))
        .take(_SALTED_KEYS)
    )
    hot_key_hashes = [f"{row.key}L" for row in top_keys]
    if not hot_key_hashes:
        return rows.join(lookup_df.hint("merge"), key)
    salt_count_expr = (
        f"if(xxhash64({key}) IN ({', '.join(hot_key_hashes)}), {num_salts}L, 1L)"
    )
    salted_df = rows.withColumn(
        "salt", F.expr(f"pmod(xxhash64({spread}), {salt_count_expr})")
    )
    replicated_df = lookup_df.withColumn(
        "salt", F.expr(f"explode(sequence(0L, {salt_count_expr} - 1))")
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "salt"]).drop("salt")


def with_group_aggregates(
    df: DataFrame,
    key: str,
    spread: str,
    having: str = "true",
    **aggregates: str | Column,
) -> DataFrame:
    """Add each group's aggregates to its rows, keeping only the groups that satisfy ``having``.

    Unlike a window function, this never forces a whole group into one task. Rows are salted by the
    expression ``spread``, and a group's aggregates are replicated only for the salts it uses. Keys
    must not be null.
    """
    salted_df = df.withColumn(
        "salt", F.expr(f"int(pmod(xxhash64({spread}), {_SALTS}))")
    )
    used_salts_expr = (
        f"filter(sequence(0, {_SALTS - 1}), salt -> getbit(salts, salt) = 1)"
    )
    aggregated_df = (
        salted_df.groupBy(key)
        .agg(*aliased_columns(salts="bit_or(shiftleft(1L, salt))", **aggregates))
        .where(having)
        .withColumn("salt", F.explode(F.expr(used_salts_expr)))
    )
    return salted_df.join(aggregated_df.hint("merge"), [key, "salt"]).drop(
        "salt", "salts"
    )


def _split_batch(batch: pa.RecordBatch, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    row_bytes = np.full(batch.num_rows, 8 * batch.num_columns)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    for start, length in zip(
        *ragged.find_runs(ragged.lengths_to_bounds(row_bytes)[:-1] // chunk_bytes)
    ):
        yield batch.slice(start, length)


def _ship_code(spark: SparkSession) -> None:
    """Make this library importable on executors where it is not installed."""
    sc = spark.sparkContext
    with _ship_code_lock:
        if any(path.endswith(_ARCHIVE) for path in sc.listFiles):
            return
        package_dir = Path(__file__).resolve().parents[1]
        if not package_dir.is_dir():
            return  # Already running from an archive, which Spark distributes automatically.
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in package_dir.rglob("*.py"):
                archive.writestr(
                    str(path.relative_to(package_dir.parent)), path.read_bytes()
                )
        archive_path = f"{get_shared_dir(spark)}/code-{uuid.uuid4().hex}/{_ARCHIVE}"
        fs = HadoopFileSystem(spark, archive_path)
        fs.write_bytes(archive_path, buffer.getvalue())
        sc.addPyFile(fs.full_name(archive_path))
