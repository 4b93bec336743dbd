import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import ragged
from patronage.llm.words import ALPHANUMERIC_TABLE, Words, hash_ngrams
from tests.llm.corpora import ascii_lower, word_ngrams, words_of

TEXTS = st.lists(st.none() | st.text("aB9é😀\0.- \n\t ", max_size=60), max_size=6)
property_test_settings = settings(deadline=None, database=None, derandomize=True)


def split(texts, *options):
    return Words.of(pa.array(texts, pa.string()), *options)


def group_words_by_text(words):
    decoded = [word.decode() for word in words.as_arrow().to_pylist()]
    return [decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@property_test_settings
@given(TEXTS)
def test_split_matches_regex_reference(texts):
    assert group_words_by_text(split(texts)) == list(map(words_of, texts))
    assert group_words_by_text(split(texts).single_spaced()) == list(
        map(words_of, texts)
    )
    alphanumeric_words = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        for text in texts
    ]
    assert (
        group_words_by_text(split(texts, ALPHANUMERIC_TABLE, True))
        == alphanumeric_words
    )


def test_hashes_depend_on_every_byte_and_ignore_separators():
    distinct_words = {
        "a" * n + suffix for n in range(70) for suffix in ("b", "\0", "\0\0", "ba", "a")
    }
    first, second = (
        split([separator.join(sorted(distinct_words))]).hashes
        for separator in (" ", "\n\t")
    )
    assert len(set(first)) == len(distinct_words)
    assert (first == second).all()


def test_hashes_are_position_independent():
    words = split([f"a bb {'c' * 9} {'d' * 40} e f g " * 8000])
    for hashes in (words.hashes, hash_ngrams(words.hashes, 13)):
        assert len(set(hashes)) == 7 and (hashes[7:] == hashes[:-7]).all()


def test_hash_collisions_do_not_merge_distinct_windows():
    text = "a b c a b d a b c"
    words = split([text.replace("d a ", "d a\n\t")])
    windows, _ = words.windows(3)
    candidates, labels = words.equal_windows(
        windows, 3, np.zeros(len(windows), np.uint64)
    )
    ngrams = [word_ngrams(text.split(), 3)[position] for position in candidates]
    assert len(set(labels)) == len(set(ngrams)) == len(set(zip(labels, ngrams))) == 6


def test_span_removal_preserves_remaining_whitespace():
    texts = pa.array(["a b\n\nc d é\nf", " untouched ", None, "all gone"])
    actual = Words.of(texts).cut(texts, [[(0, 1), (3, 4)], [], [], [(0, 2)]])
    assert actual.to_pylist() == ["b\n\nc é\nf", " untouched ", None, ""]


def test_time_major_layout():
    values = np.array(list("abXYZq"))
    lengths = np.array([2, 3, 0, 1])
    for reverse, expected in ((False, ["Xaq", "Yb", "Z"]), (True, ["Zbq", "Ya", "X"])):
        layout = ragged.TimeMajorLayout(lengths, reverse)
        assert [
            "".join(values[layout.order][step]) for step in layout.steps
        ] == expected
