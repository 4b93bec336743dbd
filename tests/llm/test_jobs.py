"""Test the jobs and the pipeline on a generated corpus and on edge-case and empty inputs."""

import html
import random
import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from patronage import CheckFailed
from patronage.llm import jobs, sql, toxicity
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    edge_case_rows,
    generate_prose,
    table,
    word_ngrams,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, index_by_key, run_sql

PER_DOCUMENT_JOBS = [
    jobs.shard_placement,
    jobs.benchmark_overlap,
    jobs.quality_verdicts,
    jobs.repeated_passages,
    jobs.near_duplicates,
    jobs.toxicity_scores,
    jobs.likelihood_scores,
    jobs.encoding_round_trip,
    jobs.tokenizer_alignment,
]


def write_data_dir(spark, data_dir, documents, labels=(), benchmark=()):
    tables = {
        "documents": table(spark, documents).selectExpr("*", "length(text) AS n_chars"),
        "labels": table(spark, labels, 1, "doc_id long, toxic int"),
        "benchmark": table(spark, benchmark, 1, "item_id long, text string"),
    }
    for name, df in tables.items():
        df = df if name == "labels" else with_conflicting_columns(df)
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    ["benchmark_overlap", "repeated_passages", "near_duplicates", "top_collocations"],
)
def test_job_matches_reference_sql(spark, sample, name):
    job = getattr(jobs, name)
    query = getattr(sql, name.upper())
    assert_same_rows(job(spark, sample), run_sql(sample, query))


def test_main_texts_match_article_content(spark, sample):
    actual = index_by_key(jobs.main_texts(spark, sample), "page_id")
    for page in jobs.read(spark, sample, "pages").collect():
        parts = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page.html, re.S)[1]
        )
        expected = "\n\n".join(
            " ".join(html.unescape(p).split()) for p in parts if p.strip()
        )
        assert actual[page.page_id]["text"] == expected
        assert actual[page.page_id]["n_chars"] == len(expected)


def test_quality_verdicts_agree_with_labels(spark, sample, tokenizer_dir):
    labels = jobs.read(spark, sample, "labels")
    verdicts_df = (
        jobs.quality_verdicts(spark, sample)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    pass_rates = dict(
        verdicts_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.15


def test_toxicity_accuracy_and_recall_on_held_out_labels(spark, sample):
    larger_sample = str(Path(sample).with_name("sf0.1"))
    documents = jobs.read(spark, larger_sample)
    labels = jobs.read(spark, larger_sample, "labels")
    model = toxicity.train(documents, labels.filter("doc_id % 4 > 0"))
    scores = toxicity.score(documents, model).withColumnRenamed("toxic", "found")
    rows = scores.join(labels.filter("doc_id % 4 = 0"), "doc_id").collect()
    assert sum(row.found == bool(row.toxic) for row in rows) >= 0.98 * len(rows)
    assert sum(row.found for row in rows if row.toxic) >= 0.9 * sum(
        row.toxic for row in rows
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(spark, sample):
    held_out = jobs.likelihood_scores(spark, sample).filter("held_out").collect()
    assert (
        sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out) > 100
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_jobs_handle_edge_case_and_empty_input(spark, tmp_path, tokenizer_dir, rows):
    data_dir = write_data_dir(spark, tmp_path, rows)
    other_jobs = [jobs.token_length_histogram, jobs.packed_pieces, corpus_pipeline.run]
    with ThreadPoolExecutor(5) as pool:
        all_jobs = PER_DOCUMENT_JOBS + other_jobs
        counts = dict(
            zip(
                all_jobs,
                pool.map(lambda job: len(job(spark, data_dir).collect()), all_jobs),
            )
        )
    assert {counts[job] for job in PER_DOCUMENT_JOBS} == {len(rows)}
    assert {bool(counts[job]) for job in other_jobs} == {bool(rows)}


def test_each_pipeline_stage_writes_expected_output(spark, tmp_path, encode):
    texts = {i: generate_prose(i, 150) for i in range(60)}
    passage = generate_prose("passage", 60)
    item = generate_prose("item", 30)
    # The toxic phrase is synthetic.
    injected_texts = {
        i: f"{generate_prose(i, 150)} zorgish zorgs" for i in range(60, 70)
    } | {
        70: texts[1],
        71: texts[2] + " with an afterthought",
        72: f"{generate_prose(72, 150)} {passage}",
        73: f"{generate_prose(73, 150)} {passage}",
        74: f"{generate_prose(74, 150)} {item}",
    }
    labels = [(i, int(i >= 60)) for i in range(30, 66)]
    data_dir = write_data_dir(
        spark, tmp_path, list((texts | injected_texts).items()), labels, [(1, item)]
    )
    pieces = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").collect()

    filtered = texts | {i: text for i, text in injected_texts.items() if i >= 70}
    doc_deduped = {i: text for i, text in filtered.items() if i not in (70, 71)}
    passage_deduped = doc_deduped | {73: generate_prose(73, 150)}
    decontaminated = passage_deduped | {74: generate_prose(74, 150)}
    for (name, _), expected in zip(
        corpus_pipeline.STAGES, [filtered, doc_deduped, passage_deduped, decontaminated]
    ):
        stage_df = spark.read.parquet(f"{data_dir}/out/{name}")
        assert stage_df.dtypes == jobs.read(spark, data_dir).dtypes
        assert sorted(map(tuple, stage_df.collect())) == [
            (i, text, len(text), *["mine"] * len(CONFLICTING_COLUMNS))
            for i, text in sorted(expected.items())
        ]
    token_counts = {i: len(encode(text)) + 1 for i, text in decontaminated.items()}
    assert {piece.doc_id: piece.doc_tokens for piece in pieces} == token_counts


def test_pipeline_resumes_after_failed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_data_dir(spark, tmp_path, [(1, "a"), (2, "b")])
    started_stages = []

    def run_pipeline(**conditions):
        def run_stage(name, _, documents, __):
            started_stages.append(name)
            return documents.filter(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [(n, partial(run_stage, n)) for n in conditions]
        )
        return corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").count()

    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        run_pipeline(first="true", second="assert_true(doc_id = 1) IS NULL")
    assert run_pipeline(first="true", second="true") == 2 and started_stages == [
        "first",
        "second",
        "second",
    ]

    table(spark, [(3, "c")]).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    with pytest.raises(CheckFailed, match="other input files"):
        run_pipeline(first="true", second="true")


def test_20mb_document_is_processed_without_truncation(spark, tmp_path, tokenizer_dir):
    rng = random.Random(0)
    vocabulary = generate_prose("vocabulary", 3000).replace(".", "").split()
    words = rng.choices([3 * word for word in vocabulary], k=1_150_000)
    text = " ".join(words)
    item = " ".join(words[-12:])
    data_dir = write_data_dir(
        spark, tmp_path, [(1, text), (2, " ".join(words[-60:]))], [], [(1, item)]
    )
    other_jobs = [
        jobs.token_length_histogram,
        jobs.top_collocations,
        corpus_pipeline.run,
    ]
    all_jobs = PER_DOCUMENT_JOBS + other_jobs

    with ThreadPoolExecutor(4) as pool:
        results = dict(
            zip(
                all_jobs,
                pool.map(lambda job: sorted(job(spark, data_dir).collect()), all_jobs),
            )
        )

    assert results[jobs.shard_placement][0].size == len(text) + 1 > 20_000_000
    assert results[jobs.benchmark_overlap][0][1:3] == (len(words), 12)
    assert results[jobs.quality_verdicts][0].n_words == len(words)
    assert results[jobs.likelihood_scores][0].n_tokens == len(words) + 1
    assert [row.n_removed for row in results[jobs.repeated_passages]] == [0, 60]
    assert results[jobs.near_duplicates][0].n_shingles == len(
        set(word_ngrams(words, 4))
    )
    assert (
        results[jobs.encoding_round_trip][0].decoded_sha256
        == sha256(text.encode()).hexdigest()
    )
    assert results[jobs.tokenizer_alignment][0].n_groups >= len(words)
    pieces = [piece for piece in results[corpus_pipeline.run] if piece.doc_id == 1]
    assert sum(piece.length for piece in pieces) == pieces[0].doc_tokens > len(words)
