"""Preprocess raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the columns of ``docs``. The data directory contains ``documents``, their
toxicity ``labels`` and the ``benchmark`` that must not leak into training.

Every stage processes texts of any length without truncation, returns an empty table for empty
input, and passes through extra columns of any name. The exception is ``n_chars``, which is
recomputed when text is removed.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from patronage.errors import CheckFailed
from patronage.functions.frames import union_by_name
from patronage.llm import (
    decontamination,
    jaccard_join,
    packing,
    substring_dedup,
    toxicity,
)
from patronage.llm.jobs import read
from patronage.llm.vocabulary import WORD_BPE, Vocabulary
from patronage.session import build_session, get_shared_dir
from patronage.sources.editions import digest_of, list_files
from patronage.sources.files import HadoopFileSystem
from patronage.sources.tables import get_table_path

_INPUTS = ("documents", "labels", "benchmark")
_MADE_FROM = "_made_from"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a severity model trained on the labelled corpus.

    Null or empty texts and documents with a probability of exactly 0.5 are kept. Duplicate rows
    get the same prediction.
    """
    model = toxicity.train(read(spark, sf_dir), read(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% or more of their 5-word shingles.

    Null and empty texts never match and are kept. Rows with the same id and text count as one.
    """
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.SimilarityConfig(width=5, threshold=0.8)
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cut the passages of 50 words or more that an earlier document has. Stock phrases stay.

    Null and empty texts stay as they are, and rows with the same id cut nothing from each other.
    """
    return substring_dedup.deduplicate_substrings(docs, width=50)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that mostly consist of them.

    Documents that lose exactly half their text are kept, as are null and empty texts. Passages are
    removed from every copy of a duplicate row.
    """
    return decontamination.decontaminate(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into sequences of length 2048, returning one row per document chunk.

    A null or empty text produces only the end-of-document token. Duplicate rows are all packed,
    and ties between split points go to the last one.
    """
    return packing.pack(docs, Vocabulary(spark, WORD_BPE))


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed chunks.

    Each stage is written to ``<output_dir>/<stage>`` as Parquet and read back, so losing an
    executor does not recompute earlier stages. A rerun with the same directory reuses completed
    stages, or raises ``CheckFailed`` if the input files have changed. ``output_dir`` defaults to a
    new directory in shared storage.
    """
    output_dir = output_dir or f"{get_shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    listings = (list_files(spark, get_table_path(sf_dir, table)) for table in _INPUTS)
    fs = HadoopFileSystem(spark, output_dir)
    input_digest = digest_of(union_by_name(listings))
    docs = read(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        temp_dir = f"{output_dir}/_draft-{uuid.uuid4().hex}"
        if not fs.exists(stage_dir):
            stage(spark, docs, sf_dir).write.parquet(temp_dir, compression="zstd")
            fs.write_text(f"{temp_dir}/{_MADE_FROM}", input_digest)
            fs.move(temp_dir, stage_dir)
        elif (
            not fs.exists(marker := f"{stage_dir}/{_MADE_FROM}")
            or fs.read_text(marker) != input_digest
        ):
            raise CheckFailed(
                f"{stage_dir} was made from other input files; use a new folder"
            )
        docs = spark.read.parquet(stage_dir)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the input tables"
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="where the stages go"
    )
    options = parser.parse_args()
    packed_df = run(build_session(), options.data, options.output)
    totals = "count_if(start = 0) AS documents", "count_if(offset = 0) AS sequences"
    packed_df.selectExpr(*totals, "sum(length) AS tokens").show()


if __name__ == "__main__":
    main()
