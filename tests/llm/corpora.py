"""Small test corpora. All text is synthetic."""

import random
import re

from patronage.functions.frames import create_literal_table

ASCII_LOWERCASE_MAP = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "others",
    "text_key",
    "row_key",
    "runs",
    "toxic",
    "n_words",
    "size",
    "lane",
    "a.b",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(ASCII_LOWERCASE_MAP)


def word_ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def generate_prose(
    seed, num_words: int, syllables: str = "ka lo mi the ran ing on es ter bu st ar"
) -> str:
    """Generate deterministic sentences of words built from random syllables."""
    rng = random.Random(str(seed))
    parts = syllables.split()
    words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, duplicate texts and ids, unusual characters and extreme lengths."""
    duplicate_text = generate_prose("shared", 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\v\f\r "),
        (9004, "one"),
        (9005, "ONE"),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9006, generate_prose("other", 30)),
        (9007, duplicate_text.replace(" ", " \n\t")),
        (None, duplicate_text),
        (None, None),
        (-(2**62), generate_prose("first", 20)),
        (2**62, generate_prose("first", 20).upper()),
        (9008, "Ünïcödé ÉÈ 日本語 😀 \x00 zero width é it's <|endoftext|> " * 4),
        (9009, "x" * 20_000 + " " + "x" * 19_999 + "y"),
        (9010, generate_prose("long", 30_000)),
        (9011, "again " * 500),
    ]


def tokenizer_edge_case_rows(num_rows: int) -> list[tuple[int, str]]:
    """Return short texts mixing whitespace, contractions, combining marks and special tokens."""
    rng = random.Random(num_rows)
    parts = [" "] * 12 + ["  ", "\n\n", "\r\n", *"\n\t\xa0\u2003\u3000\x85\x1c"]
    parts += "the a Thing 's ' ll 'LL 12 3.5 ... é e\u0301 日本".split()
    parts += [
        "😀",
        "\x00",
        "<s>",
        "</s>",
        "<0x41>",
        "<|endoftext|>",
        "ﬁ",
        "\u200b",
        "\u088f",
    ]
    return [(i, "".join(rng.choices(parts, k=i % 14))) for i in range(num_rows)]


def table(
    spark, rows, num_partitions: int = 3, schema: str = "doc_id long, text string"
):
    return create_literal_table(spark, rows, schema).repartition(num_partitions)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
