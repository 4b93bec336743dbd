"""Column conventions of a documents table, shared by the operators that filter or rewrite it."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.errors import SchemaError
from patronage.functions.columns import quoted

SPANS_TYPE = "array<struct<start: long, end: long>>"


def select_id_and_text(documents: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` as a string, and any extra columns."""
    if missing := {"doc_id", "text"} - set(documents.columns):
        raise SchemaError(f"documents lack the columns {sorted(missing)}")
    return documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_columns
    )


def text_key() -> Column:
    """Return ``text_key``, a text hash that distinguishes rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(F.col("text").cast("string")).alias("text_key")


def row_key() -> Column:
    """Return ``row_key``, the null-safe key for joining results back to their documents.

    Its type is fixed because a join that has to cast the key cannot reuse an existing partitioning.
    """
    key = F.struct("doc_id", "text_key").cast("struct<doc_id: long, text_key: long>")
    return key.alias("row_key")


def pack_other_columns(documents: DataFrame) -> Column:
    """Pack all columns except ``text`` into an ``others`` struct to avoid name collisions."""
    return F.struct(
        *[quoted(name) for name in documents.columns if name != "text"]
    ).alias("others")


def schema_with_others(df: DataFrame, schema: str) -> StructType:
    """Parse a DDL schema and append the ``others`` field if ``df`` has that column."""
    passthrough_fields = [field for field in df.schema if field.name == "others"]
    return StructType([*StructType.fromDDL(schema), *passthrough_fields])


def restore_columns(
    df: DataFrame, documents: DataFrame, edited: str = "false"
) -> DataFrame:
    """Restore the columns of ``documents`` from the ``text`` and ``others`` columns of ``df``.

    If present, ``n_chars`` is recomputed for the rows that satisfy the SQL condition ``edited``.
    """
    columns = {name: F.col("others").getField(name) for name in documents.columns}
    columns["text"] = F.col("text")
    if "n_chars" in columns:
        text_length = F.length("text").cast(documents.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.expr(edited), text_length).otherwise(
            columns["n_chars"]
        )
    return df.select([column.alias(name) for name, column in columns.items()])


def chunk_to_columns(chunk: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return a chunk's columns by name, so they can be passed through alongside new ones."""
    return dict(zip(chunk.schema.names, chunk.columns, strict=True))


def ids_of(chunk: pa.RecordBatch) -> np.ndarray:
    """Return a chunk's document ids, filling nulls with the minimum long so they still sort first."""
    return chunk["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
