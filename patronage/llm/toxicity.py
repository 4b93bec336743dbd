"""Toxicity severity scoring with cumulative-link ordinal regression on word and prefix features.

Spark screens every word and word prefix in the labelled sample for association with toxicity.
The model is fitted on all features that pass, with no cap on their number, and retains those with
a non-zero weight. Prefixes let one weight cover all inflections of an insult. Scoring is a single
pass without a shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.errors import log
from patronage.functions.columns import aliased_columns, quoted
from patronage.functions.frames import scalar, union_by_name
from patronage.llm import documents as docs
from patronage.llm import ordinal, ragged, tasks
from patronage.llm.words import ALPHANUMERIC_TABLE, Words

_STEM_BYTES = range(3, 11)
_DENSITY_LEVELS = 3
_CHUNK_BYTES = 2 << 20
# Fraction of the sample reserved equally across grades, so that rare grades are represented.
_RESERVED_SHARE = 0.1
_FEATURES_SCHEMA = "text_key long, grade long, stands_for double, columns array<int>, values array<float>"
_SCORES_SCHEMA = (
    "doc_id long, expected_severity double, p_toxic double, grade long, toxic boolean"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, feature selection and solver settings.

    Training uses up to ``max_labels`` labelled rows, sampled by hash within each grade.

    A feature must occur in at least ``min_texts`` toxic texts, at ``min_lift`` or more times its
    rate in clean texts. Its L1 penalty is ``penalty`` divided by its G statistic, so the model
    favours well-supported features over those that fit the sample by chance.

    The solver makes on the order of a hundred passes over the sample. A feature matrix with at
    most ``local_entries`` entries is collected to the driver to avoid one Spark job per pass. The
    resulting model is the same either way.
    """

    max_labels: int = 30_000
    min_texts: int = 2
    min_lift: float = 3.0
    penalty: float = 10.0
    local_entries: int = 4_000_000


@dataclass(frozen=True)
class SeverityModel:
    """Sorted feature hashes with three weights each, and the thresholds between grades.

    The last weight is a length normalisation term that lowers the score of longer texts.
    """

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def judge(self, texts: pa.Array) -> tasks.Columns:
        """Predict each text's expected grade, median grade and probability of a grade above 0."""
        feature_matrix = _build_feature_matrix(texts, self.features)
        exceedance_probs = ordinal.exceedance_probabilities(
            feature_matrix.times(self.weights), self.thresholds
        )
        grade_probs = -np.diff(exceedance_probs, prepend=1, append=0)
        median = self.grades[(exceedance_probs > 0.5).sum(axis=1)]
        return {
            "expected_severity": grade_probs @ self.grades,
            "p_toxic": grade_probs @ (self.grades > 0),
            "grade": median,
            "toxic": median > 0,
        }


def train(
    documents: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> SeverityModel:
    """Train a model on ``labels``, whose ``column`` grades each ``doc_id`` from 0 (clean) upwards.

    Binary labels are refined: after an initial binary fit, the half of the toxic texts with the
    higher weighted feature density becomes grade 2. Null labels and unknown ids are ignored, and
    duplicate texts are deduplicated to their highest grade. With fewer than two distinct grades
    there is nothing to fit, and the model classifies every text as clean.
    """
    sample, grade_weights = _stratified_sample(
        documents, labels, column, training.max_labels
    )
    grade_counts = dict(sample.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        log.warning(
            "the labels hold fewer than two grades, so no text will count as toxic"
        )
        return SeverityModel(
            np.empty(0, np.uint64), np.zeros(1), np.empty(0), np.zeros(1, int)
        )

    features, g_statistics = _select_features(sample, grade_counts, training)
    penalties = training.penalty / np.append(
        g_statistics.repeat(_DENSITY_LEVELS), np.inf
    )
    weight_map = F.create_map(
        *(F.lit(value) for pair in grade_weights.items() for value in pair)
    )

    def featurize(chunk: pa.RecordBatch) -> tasks.Columns:
        return docs.chunk_to_columns(chunk) | _matrix_to_lists(
            _build_feature_matrix(chunk["text"], features)
        )

    weighted_df = sample.withColumn("stands_for", weight_map[F.col("grade")])
    features_df = tasks.checkpoint(
        tasks.map_chunks(weighted_df, featurize, _FEATURES_SCHEMA, _CHUNK_BYTES)
    )
    weights, thresholds, grades = _fit(features_df, penalties, training)
    if grades.tolist() == [0, 1]:
        is_active = _active_columns(weights)
        features, refined_df = features[is_active[:-1:_DENSITY_LEVELS]], _refine_labels(
            features_df, weights
        )
        weights, thresholds, grades = _fit(refined_df, penalties[is_active], training)
    is_active = _active_columns(weights)
    return SeverityModel(
        features[is_active[:-1:_DENSITY_LEVELS]], weights[is_active], thresholds, grades
    )


def score(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, ``p_toxic``, median ``grade`` and ``toxic`` per row.

    Null or empty texts are scored as having no features, and long texts are never truncated. A
    probability of exactly 0.5 resolves to the lower grade. Duplicate rows are each scored.
    """
    return _score_rows(docs.select_id_and_text(documents), model, _SCORES_SCHEMA)


def drop_toxic(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Filter out the rows classified as toxic and return the rest unchanged."""
    packed_df = docs.select_id_and_text(documents, docs.pack_other_columns(documents))
    scored_df = _score_rows(packed_df, model, "text string, toxic boolean")
    return docs.restore_columns(scored_df.filter("NOT toxic"), documents)


def _score_rows(df: DataFrame, model: SeverityModel, schema: str) -> DataFrame:
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    return tasks.map_chunks(
        df,
        lambda chunk: docs.chunk_to_columns(chunk)
        | broadcast_model.value.judge(chunk["text"]),
        docs.schema_with_others(df, schema),
        _CHUNK_BYTES,
    )


def _total_feature_weights(weights: np.ndarray) -> np.ndarray:
    """Return the total weight of each column's feature, and 0 for the length column."""
    return np.append(
        weights[:-1].reshape(-1, _DENSITY_LEVELS).sum(axis=1).repeat(_DENSITY_LEVELS), 0
    )


def _active_columns(weights: np.ndarray) -> np.ndarray:
    """Return a mask selecting all columns of features with positive weight, plus the length column."""
    return np.append(_total_feature_weights(weights)[:-1] > 0, True)


def _stratified_sample(
    documents: DataFrame, labels: DataFrame, column: str, max_rows: int
) -> tuple[DataFrame, dict[int, float]]:
    """Return up to ``max_rows`` distinct texts with their ``grade``, and a sample weight per grade.

    Rare grades are oversampled so that they are not lost, and down-weighted to compensate.
    """
    grades_df = labels.select(
        *aliased_columns(doc_id="bigint(doc_id)", grade=f"bigint({quoted(column)})")
    )
    max_grade = aliased_columns(grade="max(grade)")
    grades_df = tasks.checkpoint(grades_df.dropna().groupBy("doc_id").agg(*max_grade))
    grade_counts = dict(grades_df.groupBy("grade").count().collect())
    reserved = {
        g: min(n, int(_RESERVED_SHARE * max_rows / len(grade_counts)) or 1)
        for g, n in grade_counts.items()
    }
    free_slots, remaining_rows = (
        total - sum(reserved.values())
        for total in (max_rows, sum(grade_counts.values()))
    )
    fraction = min(max(free_slots, 0) / max(remaining_rows, 1), 1)
    quotas = {
        g: reserved[g] + int(fraction * (n - reserved[g]))
        for g, n in grade_counts.items()
    }
    inverse_rates = {
        grade: grade_counts[grade] / quota for grade, quota in quotas.items()
    }
    id_hash = F.xxhash64("doc_id")
    strata = (
        grades_df.filter(f"grade = {g}").orderBy(id_hash).limit(n)
        for g, n in quotas.items()
    )
    sampled_labels_df = union_by_name([grades_df.limit(0), *strata])
    texts_df = docs.select_id_and_text(documents).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    sample = tasks.checkpoint(
        texts_df.groupBy(*aliased_columns(text="nvl(text, '')")).agg(*max_grade)
    )
    # One doc_id can map to many texts, so apply the limit to the texts as well.
    keyed_df = sample.select("*", docs.text_key())
    sampled_keys_df = keyed_df.select("text_key").orderBy("text_key").limit(max_rows)
    capped_df = tasks.checkpoint(
        keyed_df.join(F.broadcast(sampled_keys_df), "text_key", "left_semi")
    )
    return capped_df, {
        grade: weight / min(inverse_rates.values())
        for grade, weight in inverse_rates.items()
    }


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and word prefix, and the index of the text containing it."""
    word_indices, prefix_hashes = zip(*map(words.stems, _STEM_BYTES), strict=True)
    text_indices = ragged.owners(words.counts)
    return np.concatenate([words.hashes, *prefix_hashes]), np.append(
        text_indices, text_indices[np.concatenate(word_indices)]
    )


def _build_feature_matrix(texts: pa.Array, features: np.ndarray) -> ordinal.SparseRows:
    """Build a sparse matrix with three columns per feature and a final negative log-length column.

    The three columns cover successive ranges of feature density: up to basic presence (once in
    2,000 words), up to about one word in a hundred, and above that. This lets the model tell an
    insult from a word that is harmless in isolation, and keeps chance matches from inflating the
    score of long texts.
    """
    words = Words.of(texts, ALPHANUMERIC_TABLE, lower=True)
    hashes, text_indices = _extract_features(words)
    match_indices, feature_indices = ragged.find_hashes(hashes, features)
    pair_keys, counts = np.unique(
        text_indices[match_indices] << 32 | feature_indices, return_counts=True
    )
    rows = pair_keys >> 32
    feature_indices = pair_keys & 0xFFFFFFFF
    presence = counts / np.maximum(words.counts[rows] / 2000, 1)
    percent = 100 * counts / (words.counts[rows] + 100)
    values = np.column_stack(
        [presence.clip(max=1), 2 * percent.clip(max=1), np.log(percent)]
    )
    pair_indices, levels = np.nonzero(values > 0)
    return ordinal.SparseRows(
        np.append(rows[pair_indices], np.arange(len(texts))),
        np.append(
            _DENSITY_LEVELS * feature_indices[pair_indices] + levels,
            np.full(len(texts), _DENSITY_LEVELS * len(features)),
        ),
        np.append(values[pair_indices, levels], -np.log1p(words.counts / 1000)),
        (len(texts), _DENSITY_LEVELS * len(features) + 1),
    )


def _select_features(
    sample: DataFrame, grade_counts: dict[int, int], training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features associated with grades above the lowest, and their G statistics."""
    min_grade = min(grade_counts)
    n_clean = grade_counts[min_grade]
    n_toxic = sum(grade_counts.values()) - grade_counts[min_grade]

    def count_document_frequencies(chunk: pa.RecordBatch) -> tasks.Columns:
        hashes, text_indices = _extract_features(
            Words.of(chunk["text"], ALPHANUMERIC_TABLE, lower=True)
        )
        features, feature_indices = np.unique(hashes, return_inverse=True)
        pair_keys = np.sort(feature_indices << 32 | text_indices)
        pair_keys = pair_keys[ragged.find_runs(pair_keys)[0]]
        is_toxic = (chunk["grade"].to_numpy() > min_grade)[pair_keys & 0xFFFFFFFF]
        return {
            "feature": features.view(np.int64),
            "toxic": np.bincount(pair_keys[is_toxic] >> 32, minlength=len(features)),
            "clean": np.bincount(pair_keys[~is_toxic] >> 32, minlength=len(features)),
        }

    def log_likelihood_sql(toxic: str | int, clean: str | int) -> str:
        terms = [
            f"({n}) * ln(greatest({n}, 1))"
            for n in (toxic, clean, f"{toxic} + {clean}")
        ]
        return "({} + {} - {})".format(*terms)

    absent_sql = log_likelihood_sql(f"{n_toxic} - toxic", f"{n_clean} - clean")
    log_ratio_sql = f"{log_likelihood_sql('toxic', 'clean')} + {absent_sql} - {log_likelihood_sql(n_toxic, n_clean)}"
    selected = (
        tasks.map_chunks(
            sample,
            count_document_frequencies,
            "feature long, toxic long, clean long",
            _CHUNK_BYTES,
        )
        .groupBy("feature")
        .agg(*aliased_columns(toxic="sum(toxic)", clean="sum(clean)"))
        .filter(f"toxic >= {training.min_texts}")
        .filter(f"toxic / {n_toxic} >= {training.min_lift} * clean / {n_clean}")
        .select("feature", *aliased_columns(strength=f"2 * ({log_ratio_sql})"))
        .filter("strength > 0")
        .toArrow()
    )
    features = selected["feature"].to_numpy().view(np.uint64)
    return np.sort(features), selected["strength"].to_numpy()[features.argsort()]


def _matrix_to_lists(matrix: ordinal.SparseRows) -> tasks.Columns:
    order = np.argsort(matrix.rows, kind="stable")
    offsets = ragged.lengths_to_bounds(np.bincount(matrix.rows))
    return {
        "columns": pa.ListArray.from_arrays(
            offsets, matrix.columns[order].astype(np.int32)
        ),
        "values": pa.ListArray.from_arrays(
            offsets, matrix.values[order].astype(np.float32)
        ),
    }


def _lists_to_matrix(
    batch: pa.RecordBatch | pa.Table, width: int
) -> ordinal.SparseRows:
    columns, values = (
        pc.list_flatten(batch[name]).to_numpy() for name in ("columns", "values")
    )
    row_indices = ragged.owners(pc.list_value_length(batch["columns"]).to_numpy())
    return ordinal.SparseRows(
        row_indices, columns.astype(int), values.astype(float), (len(batch), width)
    )


def _fit(
    features_df: DataFrame, penalties: np.ndarray, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the ordinal regression and return its weights, thresholds and sorted grades."""
    grades, weighted_counts = zip(
        *sorted(features_df.groupBy("grade").sum("stands_for").collect()), strict=True
    )

    def make_loss_fn(batch: pa.RecordBatch | pa.Table) -> partial:
        ranks = np.searchsorted(grades, batch["grade"])
        sample_weights = batch["stands_for"].to_numpy()
        return partial(
            ordinal.misfit,
            _lists_to_matrix(batch, len(penalties)),
            ranks,
            sample_weights,
        )

    def compute_distributed_loss(params: np.ndarray) -> np.ndarray:
        return tasks.sum_over_chunks(
            features_df, lambda chunk: make_loss_fn(chunk)(params), 1 + 2 * len(params)
        )

    fits_on_driver = scalar(features_df, "sum(size(columns))") <= training.local_entries
    loss_fn = (
        make_loss_fn(features_df.toArrow().sort_by("text_key"))
        if fits_on_driver
        else compute_distributed_loss
    )
    return *ordinal.fit(loss_fn, np.array(weighted_counts), penalties), np.array(grades)


def _refine_labels(features_df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Drop inactive features and relabel toxic texts above their median density as grade 2."""

    def prune_features(chunk: pa.RecordBatch) -> tasks.Columns:
        matrix = _lists_to_matrix(chunk, len(weights))
        density = {"density": matrix.times(_total_feature_weights(weights))}
        return (
            docs.chunk_to_columns(chunk)
            | _matrix_to_lists(matrix.keeping(_active_columns(weights)))
            | density
        )

    pruned_df = tasks.checkpoint(
        tasks.map_chunks(
            features_df, prune_features, f"{_FEATURES_SCHEMA}, density double"
        )
    )
    is_above_median = F.col("density") > scalar(
        pruned_df.filter("grade = 1"), "median(density)"
    )
    return pruned_df.withColumn(
        "grade", F.col("grade") * (1 + is_above_median.cast("int"))
    )
