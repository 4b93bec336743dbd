"""Read incoming files as a stream, and run or backfill streaming jobs on them."""

import uuid
from collections.abc import Callable, Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from patronage.errors import CheckFailed
from patronage.sources.editions import without_wildcards
from patronage.sources.files import HadoopFileSystem
from patronage.sources.store import StageStore

_ROWS_KEPT_TOGETHER = 50
# By default, Spark ignores files more than a week older than the newest file it has read.
_UNLIMITED_FILE_AGE = "36500d"


def read_inbox(
    spark: SparkSession,
    inbox_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
    only: str | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories with an explicit schema.

    If ``only`` is set, this run reads only files with that name.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if only:
        reader = reader.option("pathGlobFilter", without_wildcards(only))
    return reader.parquet(inbox_dir)


def catch_up(writer: DataStreamWriter) -> None:
    """Run a streaming query from its checkpoint until all available data is processed."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay_table(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    work_dir: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Backfill a streaming job from a Parquet table, restarting the query between batches.

    A multi-file table is streamed in place; a single file is split into batches in an inbox under
    ``work_dir``. Rerunning a replay sends only new data, so the table may be appended to.
    The replay fails if rows that were already sent have been modified or deleted.
    """
    fs = HadoopFileSystem(spark, work_dir)
    source_df = spark.read.parquet(table_path)
    has_inbox, has_manifest = (
        fs.exists(f"{work_dir}/{name}") for name in ("inbox", "files")
    )
    if has_manifest or not has_inbox and len(source_df.inputFiles()) > 1:
        streams = _replay_existing_files(
            spark, table_path, schema, f"{work_dir}/files", num_batches
        )
    else:
        streams = _replay_split_file(source_df, schema, work_dir, num_batches)
    for stream_df in streams:
        catch_up(build_writer(stream_df))


def _replay_existing_files(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    manifest_dir: str,
    num_batches: int,
) -> Iterator[DataFrame]:
    """Yield a stream of one file, then of all files. The checkpoint tracks which have been read."""
    manifest_df = spark.read.load(
        table_path, "binaryFile", recursiveFileLookup=True
    ).drop("content")
    store = StageStore(spark, manifest_dir)
    if (
        store.commit("listing")
        and not store.read("listing").exceptAll(manifest_df).isEmpty()
    ):
        raise CheckFailed(
            f"files of {table_path} have changed since they were streamed"
        )
    file_count, first_path = (
        store.write("listing", manifest_df).selectExpr("count(*)", "min(path)").first()
    )
    yield read_inbox(
        spark, table_path, schema, only=unquote(first_path.rpartition("/")[2])
    )
    yield read_inbox(
        spark,
        table_path,
        schema,
        files_per_batch=max(file_count // max(num_batches - 1, 1), 1),
    )


def _replay_split_file(
    source_df: DataFrame, schema: StructType, work_dir: str, num_batches: int
) -> Iterator[DataFrame]:
    """Yield the inbox stream after each delivery. Rows are split by row index, not event time."""
    spark = source_df.sparkSession
    fs = HadoopFileSystem(spark, work_dir)
    inbox_dir = f"{work_dir}/inbox"
    staging_dir = f"{work_dir}/{uuid.uuid4().hex}"
    if existing_ids := [int(name.partition("=")[2]) for name in fs.names_in(inbox_dir)]:
        projected_df = source_df.select(*schema.names)
        delivered_df = spark.read.schema(schema).parquet(
            inbox_dir, recursiveFileLookup=True
        )
        if not delivered_df.exceptAll(projected_df).isEmpty():
            raise CheckFailed(
                f"rows in {inbox_dir} are no longer in the table that they came from"
            )
        delivery_ids = [max(existing_ids) + 1]
        pending_df = projected_df.exceptAll(delivered_df).withColumn(
            "delivery", F.lit(delivery_ids[0])
        )
    else:
        delivery_ids = range(num_batches)
        delivery_col = F.expr(
            f"pmod(_metadata.row_index div {_ROWS_KEPT_TOGETHER}, {num_batches})"
        )
        pending_df = source_df.select(*schema.names, delivery_col.alias("delivery"))
    pending_df.write.partitionBy("delivery").parquet(staging_dir)

    fs.make_folder(inbox_dir)
    for name in (f"delivery={delivery_id}" for delivery_id in delivery_ids):
        if fs.exists(f"{staging_dir}/{name}"):
            fs.move(f"{staging_dir}/{name}", f"{inbox_dir}/{name}")
        yield read_inbox(spark, inbox_dir, schema)
