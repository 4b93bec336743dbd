"""Publish the dashboard's JSON document and Parquet tables at fixed paths in the output directory."""

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from patronage.functions.columns import MONEY_TYPE
from patronage.sources.store import StageStore

DOCUMENT_FILE = "dashboard.json"
_DRAFT_FILE = "dashboard.draft.json"
_TABLE_FILE = "part-00000.parquet"


def write_document(
    store: StageStore, document: dict[str, Any], validate: Callable[[DataFrame], object]
) -> None:
    """Stage the document and publish it, unless ``validate`` raises on the staged overview."""
    store.files.write_text(
        store.path(_DRAFT_FILE), json.dumps(document, indent=2, allow_nan=False)
    )
    validate(read_overview(store, _DRAFT_FILE))
    store.files.replace(store.path(_DRAFT_FILE), store.path(DOCUMENT_FILE))


def read_overview(store: StageStore, file_name: str = DOCUMENT_FILE) -> DataFrame:
    """Read the customer count and revenue from the document; both are null if it is corrupt."""
    schema = f"overview struct<total_customers: bigint, total_revenue: {MONEY_TYPE}>"
    return store.spark.read.json(store.path(file_name), schema, multiLine=True).select(
        "overview.*"
    )


def publish_table(
    store: StageStore, table_name: str, report_df: DataFrame
) -> DataFrame:
    """Publish a small report as a plain Parquet table for external readers, and read it back.

    The table is a single file replaced atomically, so readers see either the old or the new rows.
    """
    fs = store.files
    staging_dir = store.path(f"_drafts/{uuid.uuid4().hex}")
    report_df.repartition(1).write.parquet(staging_dir)
    (part_file,) = (
        file for file in fs.names_in(staging_dir) if file.endswith(".parquet")
    )
    fs.make_folder(store.path(table_name))
    fs.replace(f"{staging_dir}/{part_file}", store.path(f"{table_name}/{_TABLE_FILE}"))
    return store.spark.read.parquet(store.path(table_name))
