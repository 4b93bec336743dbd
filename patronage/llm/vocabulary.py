"""Public tokenizer vocabularies, broadcast to executors once, with per-word token caching."""

import base64
import hashlib
import os
from collections.abc import Callable
from functools import cache, cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from patronage.llm import ragged
from patronage.llm.words import Words, encode_utf8

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"
MULTILINGUAL_BYTE_BPE = "byte_bpe_multi_50k.tiktoken"

_MAX_FILE_BYTES = 64 << 20
_REMEMBERED_WORDS = 1_500_000
_STRINGS_PER_CALL = 4096
# Pre-tokenization regex for byte-level BPE. Rank files do not include it.
RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SENTENCE_ENDS = (".", "!", "?", "\n", "。", "！", "？")
_PARTIAL_CHARACTER = "�"
_PROBE = " It's  one,\ttwo\n\nof the 3 ... café \r\n"

EncodeFn = Callable[[list[str]], list[list[int]]]


class Vocabulary:
    """A broadcast ``tokenizers`` (.json), SentencePiece (.model) or ``tiktoken`` (.tiktoken) file.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``. The file only needs to exist
    on the driver.
    """

    def __init__(self, spark: SparkSession, file: str, folder: str | None = None):
        if folder is None and not Path(file).is_absolute():
            folder = os.environ.get("TOKENIZER_DIR")
            if folder is None:
                raise ValueError(f"name the folder of {file}, or set TOKENIZER_DIR")
        path = Path(folder or "", file)
        if path.suffix not in _READERS or path.stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(
                f"{path} is no vocabulary file of the kinds {sorted(_READERS)}"
            )
        content = path.read_bytes()
        self.name, self.kind = path.stem, path.suffix
        self._digest = hashlib.sha256(content).digest()
        self._content = spark.sparkContext.broadcast(content)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Vocabulary) and self._digest == other._digest

    def __hash__(self) -> int:
        return hash(self._digest)

    @property
    def content(self) -> bytes:
        """The raw bytes of the vocabulary file."""
        return self._content.value

    def encoder(self) -> "Encoder":
        """Return the encoder, which is cached per process and reused by later tasks."""
        return _load_encoder(self)


@cache
def _load_encoder(vocabulary: Vocabulary) -> "Encoder":
    return _READERS[vocabulary.kind](vocabulary.content)


class Encoder:
    """Encodes texts or words as token ids. ``pieces`` holds the decoded text of each id.

    Encoded words are cached by their 64-bit hash. When the cache is full, the least frequently
    used half is evicted.
    """

    def __init__(self, encode_fn: EncodeFn, pieces: list[str], word_prefix: str):
        self._encode = encode_fn
        self._pieces = pieces
        self._word_lead = word_prefix
        self.id_type = np.min_scalar_type(len(pieces))
        self._ids = np.empty(0, self.id_type)
        self._hashes = np.empty(0, np.uint64)
        self._starts, self._lengths, self._uses = np.empty((3, 0), np.int32)

    @cached_property
    def is_byte_fallback(self) -> np.ndarray:
        """Boolean mask of the token ids that represent raw bytes rather than whole characters."""
        return np.array([_PARTIAL_CHARACTER in piece for piece in self._pieces])

    @cached_property
    def ends_sentence(self) -> np.ndarray:
        """Boolean mask of the token ids that end a sentence or a line."""
        return np.array([piece.endswith(_SENTENCE_ENDS) for piece in self._pieces])

    @cached_property
    def _ignores_spacing(self) -> bool:
        ids_per_word = self._encode([self._word_lead + word for word in _PROBE.split()])
        return self._encode([_PROBE])[0] == list(chain(*ids_per_word))

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text token counts, without adding special tokens."""
        if not self._ignores_spacing:
            return self._encode_all(encode_utf8(texts), "")
        words = Words.of(texts)
        ids, lengths = self.encode_words(words)
        return ids, ragged.segment_sums(lengths, words.bounds)

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-word token counts.

        Each word is encoded as if preceded by a space.
        """
        if (
            len(self._hashes) > _REMEMBERED_WORDS
            or len(self._ids) > 16 * _REMEMBERED_WORDS
        ):
            self._forget()
        hashes, inverse = np.unique(words.hashes, return_inverse=True)
        cache_indices = np.searchsorted(self._hashes, hashes)
        is_miss = cache_indices == len(self._hashes)
        is_miss[~is_miss] = self._hashes[cache_indices[~is_miss]] != hashes[~is_miss]
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[inverse] = np.arange(len(words))
        ids, lengths = self._encode_all(
            words.spell(word_indices[is_miss]), self._word_lead
        )

        insert_at = cache_indices[is_miss]
        self._hashes = np.insert(self._hashes, insert_at, hashes[is_miss])
        self._starts = np.insert(
            self._starts, insert_at, len(self._ids) + lengths.cumsum() - lengths
        )
        self._lengths = np.insert(self._lengths, insert_at, lengths)
        self._uses = np.insert(self._uses, insert_at, 0)
        self._ids = np.concatenate([self._ids, ids])
        cache_indices += np.cumsum(is_miss) - is_miss
        self._uses[cache_indices] += 1

        starts = self._starts[cache_indices][inverse]
        lengths = self._lengths[cache_indices][inverse]
        return self._ids[ragged.concat_ranges(starts, lengths)], lengths

    def _forget(self) -> None:
        most_used = np.argsort(-self._uses, kind="stable")[: _REMEMBERED_WORDS // 2]
        retained = np.sort(
            most_used[np.cumsum(self._lengths[most_used]) <= 8 * _REMEMBERED_WORDS]
        )
        self._ids = self._ids[
            ragged.concat_ranges(self._starts[retained], self._lengths[retained])
        ]
        self._hashes, self._lengths = self._hashes[retained], self._lengths[retained]
        self._starts = ragged.lengths_to_bounds(self._lengths)[:-1].astype(np.int32)
        self._uses = self._uses[retained] // 2

    def _encode_all(
        self, strings: list[bytes], prefix: str
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, self.id_type)], []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings[start : start + _STRINGS_PER_CALL]
            encoded = self._encode(
                [prefix + string.decode(errors="replace") for string in batch]
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), self.id_type))
            lengths += map(len, encoded)
        return np.concatenate(ids), np.array(lengths, np.int64)


def _read_tokenizer_json(content: bytes) -> Encoder:
    # Spark allocates one core to this task, so disable the tokenizer's own parallelism.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    decoder = tokenizer.decoder or tokenizers.decoders.ByteLevel()
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    pieces = [decoder.decode([token or ""]).removesuffix("</w>") for token in tokens]

    def encode(strings: list[str]) -> list[list[int]]:
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    return Encoder(encode, pieces, " ")


def _read_sentencepiece(content: bytes) -> Encoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = model.decode([[token_id] for token_id in range(len(model))], num_threads=1)
    return Encoder(lambda strings: model.encode(strings, num_threads=1), pieces, "")


def parse_tiktoken_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ``tiktoken`` file into a token-to-rank mapping. Ranks are also the token ids."""
    lines = map(bytes.split, content.splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _read_tiktoken(content: bytes) -> Encoder:
    ranks = parse_tiktoken_ranks(content)
    encoding = tiktoken.Encoding(
        "ranks", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    pieces = [token.decode(errors="replace") for token in sorted(ranks, key=ranks.get)]
    return Encoder(
        lambda strings: list(map(encoding.encode_ordinary, strings)), pieces, " "
    )


_READERS = {
    ".json": _read_tokenizer_json,
    ".model": _read_sentencepiece,
    ".tiktoken": _read_tiktoken,
}
