import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from patronage.llm.tasks import CHUNK_SETTING
from patronage.llm.vocabulary import WORD_BPE, Vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR must name the folder of the vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(spark, tokenizer_dir):
    return Vocabulary(spark, WORD_BPE, str(tokenizer_dir))


@pytest.fixture(scope="session")
def encode(tokenizer_dir):
    """Return a reference encoder that gets a full text's token ids directly from the tokenizer."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / WORD_BPE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def small_chunks(spark):
    """Lower the chunk size so that even a small corpus spans many chunks, blocks and buckets."""
    spark.conf.set(CHUNK_SETTING, "2000")
    yield
    spark.conf.unset(CHUNK_SETTING)
