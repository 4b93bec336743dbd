"""Tokenizers that map each token to exact bytes, so that token boundaries can be compared."""

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from patronage.llm import ragged
from patronage.llm.vocabulary import EncodeFn, Encoder, Vocabulary
from patronage.llm.words import Words

_SPACE_MARKER = "▁"
# A tokenizer may merge a space with preceding whitespace or with a preceding space marker.
_WHITESPACE_BYTES = [
    c.encode() for c in map(chr, range(0x3001)) if c.isspace() or c == _SPACE_MARKER
]


class ByteTokenizer:
    """Tokenizer that prefixes each text with a space and treats special tokens as plain text.

    ``lengths`` holds the byte length of each token, indexed by id.
    """

    def __init__(self, encode_fn: EncodeFn, pieces: list[bytes], word_prefix: str):
        self._encoder = Encoder(
            encode_fn, [p.decode(errors="replace") for p in pieces], word_prefix
        )
        self._pieces = pa.array(pieces, pa.large_binary())
        self.lengths = pc.binary_length(self._pieces).to_numpy()
        self.id_type = self._encoder.id_type
        self.stays_within_words = len(split_at_spaces(pieces)) == np.count_nonzero(
            self.lengths
        )

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``split_at_spaces`` output into concatenated token ids and per-text token counts."""
        ids, tokens_per_word = self._encoder.encode_words(words)
        return ids, ragged.segment_sums(tokens_per_word, words.bounds)

    def spells(self, words: Words, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return whether each text's token ids decode to exactly a space followed by that text."""
        decoded = np.frombuffer(self._pieces.take(ids).buffers()[2], np.uint8)
        bounds = ragged.lengths_to_bounds(
            ragged.segment_sums(self.lengths[ids], ragged.lengths_to_bounds(counts))
        )
        expected = ragged.as_binary(
            np.frombuffer(words.data, np.uint8), words.origins - 1
        )
        return pc.equal(ragged.as_binary(decoded, bounds), expected).to_numpy(
            zero_copy_only=False
        )


def split_at_spaces(texts: list[bytes], split_words: bool = True) -> Words:
    """Split texts at each space that ends a word, so that joining on single spaces restores them.

    Extra whitespace stays at the start of the next segment. If ``split_words`` is false, each text
    is a single segment.
    """
    data = b" ".join([b"", *texts, b" " * 8])
    raw_bytes = np.frombuffer(data, np.uint8)
    text_offsets = (
        ragged.lengths_to_bounds(np.fromiter(map(len, texts), np.int64) + 1) + 1
    )
    is_separator = (raw_bytes == ord(" ")) & split_words
    space_offsets = np.flatnonzero(is_separator)
    preceding_bytes = np.zeros(len(space_offsets), np.int64)
    for size in (1, 2, 3):
        preceding_bytes |= raw_bytes[space_offsets - size].astype(np.int64) << 8 * (
            size - 1
        )
        whitespace_codes = [
            int.from_bytes(char) for char in _WHITESPACE_BYTES if len(char) == size
        ]
        is_separator[space_offsets[np.isin(preceding_bytes, whitespace_codes)]] = False
    is_separator[text_offsets[1:] - 2] = False
    is_separator[text_offsets - 1] = True
    separators = np.flatnonzero(is_separator)
    non_empty = np.flatnonzero(np.diff(separators) > 1)
    starts = separators[non_empty] + 1
    return Words(
        data,
        starts,
        separators[non_empty + 1],
        np.searchsorted(starts, text_offsets),
        text_offsets,
    )


@cache
def byte_tokenizer(vocabulary: Vocabulary) -> ByteTokenizer:
    """Load a byte-level ``tokenizers`` file or a SentencePiece model, cached per process."""
    if vocabulary.kind not in _READERS:
        raise ValueError(
            f"{vocabulary.name} is of none of the kinds {sorted(_READERS)}"
        )
    return _READERS[vocabulary.kind](vocabulary.content)


def _read_byte_level(content: bytes) -> ByteTokenizer:
    # Disable parallelism by default, since Spark allocates one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # The vocabulary stores visible Latin-1 characters as is and remaps other bytes to U+0100 onward.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    codepoint_to_byte = dict(enumerate(remapped_bytes, 0x100))
    pieces = [
        token.translate(codepoint_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]

    def encode(strings: list[str]) -> list[list[int]]:
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    return ByteTokenizer(encode, pieces, " ")


def _read_sentencepiece(content: bytes) -> ByteTokenizer:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def id_to_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_SPACE_MARKER, " ").encode()

    pieces = list(map(id_to_bytes, range(len(model))))
    return ByteTokenizer(
        lambda strings: model.encode(strings, num_threads=1), pieces, ""
    )


_READERS = {".json": _read_byte_level, ".model": _read_sentencepiece}
