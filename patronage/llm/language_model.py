"""Score documents with a hidden Markov language model trained on the corpus itself.

Emissions are class-based: a state emits a word class with probabilities learned by Baum-Welch, and
the class emits a word in proportion to its add-one smoothed count. Frequent words are hashed into
8,191 classes with few collisions. Rare words are bucketed by prefix and suffix, and each bucket also
includes one unknown word. This keeps the full vocabulary distributed, while the broadcast
parameters have a fixed size.

Text is split on ASCII whitespace and ASCII-lowercased, and one end-of-sequence (EOS) token is
appended to each document. Words are identified by 64-bit fingerprints.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.columns import aliased_columns
from patronage.functions.frames import create_literal_table
from patronage.llm import documents as docs
from patronage.llm import hidden_markov, ragged, tasks
from patronage.llm.corpus_counts import CorpusCounts
from patronage.llm.hidden_markov import Tables
from patronage.llm.words import Words, mix64

# Class 0 is the EOS token. Frequent words are hashed into the other classes below _FIRST_SPELLING.
_FIRST_SPELLING, _CLASSES = 8192, 12288
_END_KEY = 0
# A frequent word must meet both a minimum relative frequency (1 in N tokens) and a minimum count.
_FREQUENT_ONE_IN, _FREQUENT_COUNT = 8192, 20
_CHUNK_BYTES = 2 << 20
_PARAMETERS_SCHEMA = (
    "states int, train_tokens long, distinct_tokens long, tables binary"
)


@dataclass(frozen=True)
class TrainingConfig:
    """The number of hidden states and of Baum-Welch iterations over the training documents."""

    states: int = 16
    iterations: int = 4

    def __post_init__(self):
        if self.states < 1 or self.iterations < 0:
            raise ValueError(
                "a model has at least one state, and no negative number of iterations"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model that can be saved, loaded and used to score any DataFrame of documents."""

    # Each training ``word`` with its ``occurrences``. The empty string is the EOS token.
    vocabulary: DataFrame
    # Emissions are scaled per word: multiply by a word's count plus one to get its probability.
    tables: Tables
    train_tokens: int
    distinct_tokens: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Score without training. Returns the ``score_documents`` columns except ``held_out``."""
        vocab_columns = aliased_columns(
            doc_id="bigint(NULL)", text="word", held_out="true"
        )
        vocab_rows = self.vocabulary.select(*vocab_columns, "occurrences")
        counts = CorpusCounts(
            _rows(documents, F.lit(True)).unionByName(vocab_rows), _TokenBlock
        )
        return _score_sequences(
            _encode_documents(counts, self.train_tokens), self
        ).drop("held_out")

    def save(self, path: str) -> None:
        """Save the model to a new directory as two Parquet tables, writing the parameters last."""
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        sizes = len(self.tables.starts), self.train_tokens, self.distinct_tokens
        row = (*sizes, self.tables.as_vector().astype("<f8").tobytes())
        parameters = create_literal_table(
            self.vocabulary.sparkSession, [row], _PARAMETERS_SCHEMA
        )
        parameters.write.parquet(f"{path}/parameters")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``. The vocabulary is not collected to the driver."""
        states, n_train, n_distinct, table_bytes = spark.read.parquet(
            f"{path}/parameters"
        ).first()
        tables = Tables.from_vector(np.frombuffer(table_bytes, "<f8"), states)
        return cls(
            spark.read.parquet(f"{path}/vocabulary"), tables, n_train, n_distinct
        )


def train(
    documents: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on all rows, for example on a reference corpus used to score other corpora."""
    return _fit(_rows(documents, F.lit(False)), training)[0]


def score_documents(
    documents: DataFrame, held_out: Column, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (training corpus size), ``score`` (log10 probability of the text), per-token
    ``perplexity``, and ``base_score`` (an add-one smoothed unigram baseline). A null or empty text
    consists of just the EOS token, and long texts are never truncated. Duplicate rows are all
    counted, and other columns are ignored. With no training rows, all classes are equally likely
    and the base score is 0.
    """
    model, encoded = _fit(_rows(documents, held_out), training)
    return _score_sequences(encoded, model)


def _rows(documents: DataFrame, held_out: Column) -> DataFrame:
    extra_columns = aliased_columns(
        held_out=F.coalesce(held_out, F.lit(False)), occurrences="0L"
    )
    return docs.select_id_and_text(documents, *extra_columns)


def _encode_documents(counts: CorpusCounts, n_train: int) -> DataFrame:
    encoded = counts.map_blocks(
        partial(
            _encode_block, frequent=max(n_train // _FREQUENT_ONE_IN, _FREQUENT_COUNT)
        ),
        "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, "
        "classes binary, census binary, occurrences long",
    )
    sequences = encoded.filter("occurrences = 0").drop("occurrences")
    # Partition by length so that each step of the HMM recursions processes many sequences at once.
    by_length = sequences.withColumn("band", F.floor(F.log2("n_tokens"))).hint(
        "rebalance", "band"
    )
    return tasks.checkpoint(by_length.sortWithinPartitions("n_tokens", "doc_id"))


def _fit(rows: DataFrame, training: TrainingConfig) -> tuple[LanguageModel, DataFrame]:
    """Fit a model on the training rows and return it with all rows encoded as class sequences."""
    counts = CorpusCounts(rows, _TokenBlock)
    n_train = counts.total()
    encoded = _encode_documents(counts, n_train)

    class_counts = tasks.sum_over_chunks(
        encoded.select("census").dropna(), _sum_class_counts, 2 * _CLASSES
    )
    token_counts, distinct_counts = np.rint(class_counts).reshape(2, _CLASSES)
    smoothed_counts = (
        token_counts + distinct_counts + (np.arange(_CLASSES) >= _FIRST_SPELLING)
    )
    smoothed_counts[0] = token_counts[0] + 1
    model = _baum_welch(
        encoded.filter("NOT held_out"),
        smoothed_counts / smoothed_counts.sum(),
        training,
    )
    word_tables = Tables(
        model.starts,
        model.transitions,
        model.emissions / smoothed_counts.clip(1)[:, None],
    )
    vocabulary = _count_words(rows.filter("NOT held_out"))
    return (
        LanguageModel(vocabulary, word_tables, n_train, int(distinct_counts.sum())),
        encoded,
    )


def _count_words(rows: DataFrame) -> DataFrame:
    lowercased = F.translate(F.expr("nvl(text, '')"), ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(r"[^ \t-\r]+"), 0)
    tokens = rows.select(F.explode(F.array_append(words, "")).alias("word"))
    return tokens.groupBy("word").agg(*aliased_columns(occurrences="count(*)"))


def _score_sequences(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_tables = encoded.sparkSession.sparkContext.broadcast(model.tables)

    def score_chunk(chunk: pa.RecordBatch) -> tasks.Columns:
        log_likelihoods = hidden_markov.log_likelihoods(
            broadcast_tables.value, *_unpack_sequences(chunk)
        )
        return docs.chunk_to_columns(chunk) | {
            "score": log_likelihoods + chunk["log_counts"].to_numpy()
        }

    scored = tasks.map_chunks(
        encoded.drop("census", "band"),
        score_chunk,
        "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, "
        "score double",
        _CHUNK_BYTES,
    )
    unigram_denominator = model.train_tokens + model.distinct_tokens + 1
    metrics = aliased_columns(
        train_tokens=f"{model.train_tokens}L",
        base_score=f"log_counts - n_tokens * log10({unigram_denominator}D)",
        score="score",
        perplexity="pow(10, -score / n_tokens)",
    )
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", *metrics)


def _baum_welch(
    encoded: DataFrame, class_priors: np.ndarray, training: TrainingConfig
) -> Tables:
    sequences = encoded.select("n_tokens", "classes")
    states = training.states

    def aggregate_counts(count_fn: Callable, size: int) -> np.ndarray:
        return tasks.sum_over_chunks(
            sequences, lambda c: count_fn(*_unpack_sequences(c)), size, _CHUNK_BYTES
        )

    def estimate_parameters(count_fn: Callable) -> Tables:
        total = aggregate_counts(
            lambda *args: count_fn(*args).as_vector(), (1 + states + _CLASSES) * states
        )
        return Tables.from_vector(total, states).normalised(class_priors)

    initializer = _StateInitializer(class_priors, states)
    model = estimate_parameters(
        partial(
            initializer.counts,
            kind_sizes=aggregate_counts(initializer.kind_sizes, _CLASSES),
        )
    )
    for _ in range(training.iterations):
        model = estimate_parameters(partial(hidden_markov.expected_counts, model))
    return model


class _StateInitializer:
    """Heuristic initial assignment of tokens to states, used to break symmetry between states.

    Documents are clustered by the most frequent corpus word they contain (their "kind"), which
    tends to separate languages. Each cluster gets states in proportion to its token count, and word
    classes are assigned to those states round-robin.
    """

    def __init__(self, class_priors: np.ndarray, states: int):
        is_frequent_class = (np.arange(_CLASSES) > 0) & (
            np.arange(_CLASSES) < _FIRST_SPELLING
        )
        self._ranks = np.argsort(np.lexsort((-class_priors, ~is_frequent_class)))
        self._states = states

    def _kinds(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(
            self._ranks[classes], ragged.lengths_to_bounds(lengths)[:-1]
        )

    def kind_sizes(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the token count of each document cluster."""
        return np.bincount(self._kinds(classes, lengths), lengths, _CLASSES)

    def counts(
        self, classes: np.ndarray, lengths: np.ndarray, kind_sizes: np.ndarray
    ) -> Tables:
        """Return the start, transition and emission counts under the initial state assignment."""
        states = self._states
        bounds = ragged.lengths_to_bounds(lengths)
        clusters = self._kinds(classes, lengths)
        state_bounds = np.rint(
            np.append(0, kind_sizes).cumsum() / kind_sizes.sum() * states
        ).astype(int)
        first_state = state_bounds[clusters]
        n_cluster_states = np.diff(state_bounds)[clusters].clip(1)
        state_path = (
            first_state.repeat(lengths)
            + self._ranks[classes] % n_cluster_states.repeat(lengths)
        ) % states
        transition_indices = np.delete(
            state_path[:-1] * states + state_path[1:], bounds[1:-1] - 1
        )
        emission_indices = classes.astype(np.int64) * states + state_path
        return Tables(
            np.bincount(state_path[bounds[:-1]], minlength=states),
            np.bincount(transition_indices, minlength=states * states).reshape(
                states, states
            ),
            np.bincount(emission_indices, minlength=_CLASSES * states).reshape(
                _CLASSES, states
            ),
        )


class _TokenBlock:
    """A tokenized block, where ``numbers`` indexes into ``keys`` and ``counts`` covers training rows.

    A row with nonzero ``occurrences`` is a vocabulary entry, and that value is added to the count
    of its first token.
    """

    def __init__(self, block: pa.RecordBatch):
        self.block = block
        self.words = Words.of(block["text"], lower=True)
        self.lengths = self.words.counts + 1
        tokens = np.insert(self.words.hashes, self.words.bounds[1:], _END_KEY)
        self.keys, self.numbers = np.unique(tokens, return_inverse=True)
        train_mask = np.repeat(
            ~block["held_out"].to_numpy(zero_copy_only=False), self.lengths
        )
        self.counts = np.bincount(self.numbers[train_mask], minlength=len(self.keys))
        first_tokens = self.numbers[ragged.lengths_to_bounds(self.lengths)[:-1]]
        np.add.at(self.counts, first_tokens, block["occurrences"].to_numpy())


def _encode_block(
    tokens: _TokenBlock, totals: np.ndarray, frequent: int
) -> tasks.Columns:
    """Encode each text as a sequence of word classes.

    The first row's ``census`` column holds the block's per-class statistics: its training token
    count and its fractional contribution to the distinct word count.
    """
    words = tokens.words
    bounds = ragged.lengths_to_bounds(tokens.lengths)
    affixes = np.zeros(len(tokens.keys), np.uint64)
    word_indices = np.delete(tokens.numbers, bounds[1:] - 1)
    affixes[word_indices] = words.first_bytes(2) << 8 | words.last_byte()
    classes = np.where(
        totals >= frequent,
        1 + tokens.keys % (_FIRST_SPELLING - 1),
        _FIRST_SPELLING + mix64(affixes) % (_CLASSES - _FIRST_SPELLING),
    ).astype(np.uint16)
    classes[tokens.keys == _END_KEY] = 0
    count_weights = tokens.counts, tokens.counts / totals.clip(1)
    class_counts = np.array(
        [np.bincount(classes, weights, _CLASSES) for weights in count_weights]
    )
    return docs.chunk_to_columns(tokens.block) | {
        "n_tokens": tokens.lengths,
        "n_known": ragged.segment_sums((totals > 0)[tokens.numbers], bounds),
        "log_counts": ragged.segment_sums(np.log10(totals + 1)[tokens.numbers], bounds),
        "classes": ragged.as_binary(classes[tokens.numbers], bounds),
        "census": [class_counts.tobytes()] + [None] * (tokens.block.num_rows - 1),
    }


def _sum_class_counts(chunk: pa.RecordBatch) -> np.ndarray:
    return sum(
        np.frombuffer(count_bytes) for count_bytes in chunk["census"].to_pylist()
    )


def _unpack_sequences(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    classes = np.frombuffer(b"".join(chunk["classes"].to_pylist()), np.uint16)
    return classes, chunk["n_tokens"].to_numpy()
