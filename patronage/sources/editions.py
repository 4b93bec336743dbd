"""Ledger change detection and incremental reads of newly added files."""

import re
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from patronage.errors import CheckFailed
from patronage.functions.columns import checksum, row_hash
from patronage.functions.frames import with_observation, scalar, create_literal_table
from patronage.sources import schemas

# A ledger supplied as either a Parquet path or a DataFrame.
LedgerSource = str | DataFrame

_LISTING = "path string, bytes long, modified long"


def list_files(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """List each data file's ``path``, ``bytes`` and ``modified`` time without reading its content."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=recursive)
    return files_df.selectExpr(
        "path", "length AS bytes", "unix_millis(modificationTime) AS modified"
    )


def digest_of(rows: DataFrame) -> str:
    """Return an order-independent checksum that changes if a row is added, removed or modified."""
    return scalar(rows, _content_checksum_expr(rows))


def _content_checksum_expr(rows: DataFrame) -> str:
    return checksum(row_hash(*rows.columns))


def without_wildcards(name: str) -> str:
    """Escape glob characters so that the file name is matched literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", name)


class LedgerVersion:
    """The current version of a ledger.

    A path is fingerprinted by its file listing. A DataFrame is fingerprinted by its content, which
    requires a scan and cannot distinguish appends from updates.
    """

    def __init__(self, spark: SparkSession, ledger: LedgerSource):
        self._spark = spark
        self._path = None if isinstance(ledger, DataFrame) else str(ledger)
        if self._path:
            self.files, rows = list_files(spark, self._path), spark.read.parquet(
                self._path
            )
        else:
            self.files = create_literal_table(spark, [], _LISTING)
            rows = ledger
        self.rows = schemas.require(rows, schemas.LEDGER_SCHEMA, self._path or "ledger")

    @cached_property
    def digest(self) -> str:
        """A checksum that is equal for two versions only if they contain the same rows."""
        return digest_of(self.files if self._path else self.rows)

    def rows_and_digest(self) -> tuple[DataFrame, Callable[[], str]]:
        """Return the rows and a callable that returns ``digest`` once they have all been written.

        If the digest would require a scan, it is computed as an observed metric during that write.
        """
        if self._path or "digest" in vars(self):
            return self.rows, lambda: self.digest
        rows, observation = with_observation(
            self.rows, digest=_content_checksum_expr(self.rows)
        )
        return rows, lambda: observation.get["digest"]

    def require_unchanged(self) -> None:
        """Raise if files changed while the ledger was being opened, as its listing may be stale."""
        if self._path and digest_of(list_files(self._spark, self._path)) != self.digest:
            raise CheckFailed(
                f"{self._path} is being written to; run again when that is done"
            )

    def added_since(self, previous_files_df: DataFrame) -> DataFrame | None:
        """Return the rows from files added since a previous version's file listing.

        Returns ``None`` if that listing is empty or any of its files were modified or removed.
        Only the new files' paths are collected to the driver, and only those files are read.
        """
        if (
            previous_files_df.isEmpty()
            or not previous_files_df.exceptAll(self.files).isEmpty()
        ):
            return None
        new_paths = [
            row.path for row in self.files.exceptAll(previous_files_df).collect()
        ]
        reader = self._spark.read.schema(self.rows.schema).option(
            "basePath", self._path
        )
        return (
            reader.parquet(*map(without_wildcards, new_paths))
            if new_paths
            else self.rows.limit(0)
        )
