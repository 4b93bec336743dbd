"""Jobs that run each corpus operator on a data directory and return an easily verified report.

The directory contains the ``documents``, ``pages``, ``benchmark`` and ``labels`` tables. Reports
use digests in place of the full texts or token ids that the operators return.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.columns import aliased_columns
from patronage.llm import (
    byte_pairs,
    collocations,
    decontamination,
    extraction,
    jaccard_join,
    language_model,
    packing,
    quality,
    sharding,
    substring_dedup,
    token_counts,
    toxicity,
)
from patronage.llm.token_alignment import Alignment
from patronage.llm.vocabulary import (
    BYTE_BPE,
    MULTILINGUAL_BYTE_BPE,
    PIECE_BPE,
    WORD_BPE,
    Vocabulary,
)
from patronage.sources.tables import get_table_path


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, table))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating exact duplicates."""
    documents = read(spark, data_dir)
    placement = sharding.assign_balanced_shards(
        documents, sharding.link_exact_duplicates(documents)
    )
    columns = aliased_columns(
        law="'bytes'", shard="shard", slot="slot", grown_shard="int(NULL)"
    )
    return placement.select("doc_id", "size", "text_crc32", *columns)


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length and report what a context limit at each length retains."""
    counts = token_counts.token_counts(
        read(spark, data_dir), Vocabulary(spark, WORD_BPE)
    )
    return token_counts.length_histogram(counts)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    benchmark = read(spark, data_dir, "benchmark")
    overlap_columns = aliased_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="n_hit > 0",
    )
    decontaminated = decontamination.remove_benchmark_passages(
        read(spark, data_dir), benchmark
    )
    return decontaminated.select("doc_id", "n_words", "n_hit", *overlap_columns)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read(spark, data_dir, "pages")
    extracted = extraction.extract_main_text(pages, extraction.train_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", *aliased_columns(n_chars="bigint(length(text))")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the repetition rules and its language's token fertility ranges."""
    vocabularies = [
        Vocabulary(spark, file) for file in (PIECE_BPE, MULTILINGUAL_BYTE_BPE)
    ]
    return quality.evaluate_quality(read(spark, data_dir), vocabularies)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed as duplicates of earlier documents, and hash the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(F.expr("nvl(text, '')"), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    deduplicated = substring_dedup.cut_duplicate_spans(read(spark, data_dir))
    digest = aliased_columns(kept_sha256=F.sha2(normalized_text, 256))
    return deduplicated.select("doc_id", "n_words", "n_removed", *digest)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    similarity = jaccard_join.SimilarityConfig(width=4, threshold=0.85)
    groups = jaccard_join.near_duplicate_groups(read(spark, data_dir), similarity)
    return groups.select("doc_id", "n_shingles", "component_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and report the position of each piece."""
    pieces = packing.pack(read(spark, data_dir), Vocabulary(spark, WORD_BPE))
    digest = aliased_columns(ids_crc32="crc32(ids)")
    position_columns = "sequence_id", "offset"
    return pieces.select(
        "doc_id", "start", "length", *digest, "doc_tokens", *position_columns
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity with a model trained on the labelled documents."""
    documents = read(spark, data_dir)
    return toxicity.score(
        documents, toxicity.train(documents, read(spark, data_dir, "labels"))
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on six sevenths of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(read(spark, data_dir), held_out)


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and their decoded bytes."""
    vocabulary = Vocabulary(spark, MULTILINGUAL_BYTE_BPE)
    digests = aliased_columns(
        n_tokens="bigint(size(ids))",
        ids_sha256="sha2(array_join(CAST(ids AS array<string>), ','), 256)",
        decoded_sha256=F.sha2(byte_pairs.decode_ids("ids", vocabulary), 256),
    )
    return byte_pairs.encode(read(spark, data_dir), vocabulary).select(
        "doc_id", *digests
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the alignment between byte-level and SentencePiece tokens for each document."""
    vocabularies = Vocabulary(spark, BYTE_BPE), Vocabulary(spark, PIECE_BPE)
    count_columns = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    digest = aliased_columns(groups_sha256="if(n_a = 0, '', sha2(groups, 256))")
    summary = Alignment(read(spark, data_dir), *vocabularies).summary()
    return summary.select("doc_id", *count_columns, *digest, "n_group_links")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most strongly associated collocations for each language."""
    return collocations.collocations(read(spark, data_dir))
