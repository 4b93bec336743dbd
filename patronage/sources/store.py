"""A job's output directory: named, versioned Parquet tables that are replaced atomically.

Each write goes to a new directory ``<table>/_versions/<n>`` and becomes visible only once its
commit record is written. Readers therefore see either the old or the new table, an interrupted
write is never treated as committed, and a table can be overwritten from its own contents. For
external readers, the text file ``<table>/CURRENT`` lists the current version directories; reading
``<table>`` directly as Parquet fails rather than mixing versions.
Nothing is ever deleted; ``StageStore.superseded`` lists what a retention policy may remove.
Each table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.functions.columns import quoted
from patronage.session import set_default_conf, run_concurrently, get_shared_dir
from patronage.sources.files import HadoopFileSystem

_VERSION = "stage_version"
_RECORD = "_commit.json"
_POINTER = "CURRENT"
# Tiered compaction: every 16th incremental write compacts the previous 15, every 256th also merges
# 15 compacted versions, and so on. This keeps a table to a few dozen directories while rewriting
# each row only a few times.
_FOLD_EVERY = 16
# By default, Spark sorts a task's rows by partition before writing. Concurrent writers avoid that
# sort by keeping one file open per partition; a task over the limit sorts only its remaining rows.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", "48"
# Each open file buffers a row group and several pages in memory.
_SMALL_BUFFERS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
}


@dataclass(frozen=True)
class Commit:
    """Metadata for a table snapshot: a base version followed by its incremental versions."""

    versions: list[int]
    schema: dict
    partition_by: list[str]
    # Upsert key. If set, a new row supersedes all earlier rows with the same key.
    key: list[str]
    # Custom metadata from the writer, such as the last committed batch ID.
    notes: dict[str, Any]
    additions: int = 0
    # File count and total bytes of the latest version directory, excluding this commit record.
    volume: Sequence[int] = (0, 0)
    # Parquet writer options.
    options: Mapping[str, str] = field(default_factory=dict)


def _count_compacted_versions(increment_number: int) -> int:
    if increment_number % _FOLD_EVERY:
        return 0
    return _FOLD_EVERY - 1 + _count_compacted_versions(increment_number // _FOLD_EVERY)


class StageStore:
    """Versioned tables under ``root``, or a new subdirectory of the cluster's shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(
            root or f"{get_shared_dir(spark)}/patronage-{uuid.uuid4().hex}"
        ).rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)

    def path(self, name: str) -> str:
        """Return the path of a table or document."""
        return f"{self.root}/{name}"

    def commit(self, table: str) -> Commit | None:
        """Return the table's latest commit, or None if it has none."""
        for version in sorted(self._versions(table), reverse=True):
            if self.files.exists(f"{self._folder(table, version)}/{_RECORD}"):
                return self._record(table, version)
        return None

    def is_intact(self, table: str) -> bool:
        """Return whether the table is committed and matches its recorded file counts and sizes."""
        commit = self.commit(table)
        for version in commit.versions if commit else ():
            version_dir = self._folder(table, version)
            file_count, total_bytes = self.files.volume(version_dir)
            commit_file_count, commit_bytes = self.files.volume(
                f"{version_dir}/{_RECORD}"
            )
            actual_volume = [file_count - 1, total_bytes - commit_bytes]
            if (
                not commit_file_count
                or self._record(table, version).volume != actual_volume
            ):
                return False
        return commit is not None

    def notes(self, table: str) -> dict[str, Any]:
        """Return the latest commit's custom metadata, or an empty dict if there is no table."""
        commit = self.commit(table)
        return commit.notes if commit else {}

    def read(
        self, table: str, as_of: Commit | None = None, within: Column | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one at ``as_of``. Later writes do not affect the result.

        ``within`` prunes partitions before upserts are resolved, so the result for a key is only
        guaranteed to be correct if all of its rows are in the selected partitions.
        """
        return self._rows(table, as_of or self._existing(table), within)

    def read_newest(self, table: str) -> DataFrame:
        """Read only the latest version, which contains at least all rows of the last write."""
        commit = self._existing(table)
        return self._scan(table, commit, commit.versions[-1:]).drop(_VERSION)

    def write(
        self,
        table: str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        key: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        notes: Mapping[str, Any] | Callable[[], Mapping[str, Any]] | None = None,
        check: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written data.

        ``check`` validates the data before the commit; if it raises, the old table stays current.
        ``notes`` may be a callable, which is evaluated after the rows are written.
        """
        schema = rows.schema.toNullable().jsonValue()
        commit = Commit(
            [], schema, list(partition_by), list(key), {}, options=dict(options or {})
        )
        commit = self._write_version(table, rows, commit)
        commit = replace(
            commit, notes=dict(notes() if callable(notes) else notes or {})
        )
        written_df = self._rows(table, commit)
        if check:
            check(written_df)
        self._publish(table, commit)
        return written_df

    def write_all(
        self, **tables: DataFrame | Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently, each given as a DataFrame or a function for it."""

        def write_table(table: str) -> DataFrame:
            source = tables[table]
            return self.write(
                table, source if isinstance(source, DataFrame) else source()
            )

        written_dfs = run_concurrently(
            self.spark, *(partial(write_table, table) for table in tables)
        )
        return dict(zip(tables, written_dfs, strict=True))

    def add(
        self,
        table: str,
        rows: DataFrame,
        *,
        notes: Mapping[str, Any] | None = None,
        arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append rows, or upsert them if the table has a key.

        The write is incremental regardless of table size. ``arrange`` sets the physical layout of
        the new rows and of any earlier incremental versions compacted into this one.
        """
        commit = self._existing(table)
        increment_number = commit.additions + 1
        split_index = len(commit.versions) - _count_compacted_versions(increment_number)
        retained_versions = commit.versions[:split_index]
        versions_to_compact = commit.versions[split_index:]
        if versions_to_compact:
            existing_df = _get_latest_records(
                self._scan(table, commit, versions_to_compact), commit.key
            )
            if commit.key:
                existing_df = existing_df.join(rows, commit.key, "left_anti")
            rows = existing_df.select(*map(quoted, rows.columns)).union(rows)
        notes = commit.notes | dict(notes or {})
        commit = replace(
            commit, versions=retained_versions, notes=notes, additions=increment_number
        )
        rows = arrange(rows).to(StructType.fromJson(commit.schema))
        self._publish(table, self._write_version(table, rows, commit))

    def superseded(self) -> list[str]:
        """List the old version directories that current tables no longer reference."""
        return [
            self._folder(table, version)
            for table in sorted(self.files.names_in(self.root))
            if (commit := self.commit(table))
            for version in sorted(self._versions(table))
            if version < commit.versions[-1] and version not in commit.versions
        ]

    def _folder(self, table: str, version: int) -> str:
        return f"{self.path(table)}/_versions/{version}"

    def _versions(self, table: str) -> list[int]:
        return [
            int(name) for name in self.files.names_in(f"{self.path(table)}/_versions")
        ]

    def _record(self, table: str, version: int) -> Commit:
        commit_json = self.files.read_text(f"{self._folder(table, version)}/{_RECORD}")
        return Commit(**json.loads(commit_json))

    def _existing(self, table: str) -> Commit:
        commit = self.commit(table)
        if commit is None:
            raise FileNotFoundError(f"no finished table at {self.path(table)}")
        return commit

    def _write_version(self, table: str, rows: DataFrame, commit: Commit) -> Commit:
        version = max(self._versions(table), default=0) + 1
        version_dir = self._folder(table, version)
        if commit.partition_by:
            # Partitioned tables are the large ones, so default to a higher-compression codec.
            codec = rows.sparkSession.conf.get(
                "spark.sql.parquet.compression.codec", "zstd"
            )
            writer = rows.write.options(compression=codec, **_SMALL_BUFFERS)
            set_default_conf(rows.sparkSession, *_OPEN_FILES)
            writer.options(**commit.options).partitionBy(commit.partition_by).parquet(
                version_dir
            )
        else:
            rows.write.options(**commit.options).parquet(version_dir)
        volume = list(self.files.volume(version_dir))
        return replace(commit, versions=[*commit.versions, version], volume=volume)

    def _publish(self, table: str, commit: Commit) -> None:
        commit_path = f"{self._folder(table, commit.versions[-1])}/{_RECORD}"
        self.files.write_text(f"{commit_path}.draft", json.dumps(asdict(commit)))
        self.files.move(f"{commit_path}.draft", commit_path)
        tmp_pointer_path = f"{self.path(table)}/_{_POINTER}.draft"
        self.files.write_text(
            tmp_pointer_path, "".join(f"_versions/{n}\n" for n in commit.versions)
        )
        self.files.replace(tmp_pointer_path, f"{self.path(table)}/{_POINTER}")

    def _scan(self, table: str, commit: Commit, versions: Sequence[int]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)

        def scan_version(version: int) -> DataFrame:
            df = self.spark.read.schema(schema).parquet(self._folder(table, version))
            return df.to(schema).withColumn(_VERSION, F.lit(version))

        return reduce(DataFrame.union, map(scan_version, versions))

    def _rows(
        self, table: str, commit: Commit, within: Column | None = None
    ) -> DataFrame:
        def scan_versions(versions: Sequence[int]) -> DataFrame:
            df = self._scan(table, commit, versions)
            return df if within is None else df.filter(within)

        if not commit.key or len(commit.versions) == 1:
            return scan_versions(commit.versions).drop(_VERSION)
        base_df = scan_versions(commit.versions[:1]).drop(_VERSION)
        updates_df = scan_versions(commit.versions[1:])
        unchanged_df = base_df.join(
            updates_df.select(commit.key), commit.key, "left_anti"
        )
        return _get_latest_records(updates_df, commit.key).unionByName(unchanged_df)


def _get_latest_records(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    if key:
        latest_version = F.max(_VERSION).over(Window.partitionBy(*key))
        versions = versions.withColumn(
            _VERSION, F.col(_VERSION) == latest_version
        ).filter(_VERSION)
    return versions.drop(_VERSION)
