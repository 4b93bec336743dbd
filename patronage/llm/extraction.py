"""Extract the main text of web pages by classifying their blocks with a recurrent labeller."""

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import aliased_columns
from patronage.functions.frames import scalar
from patronage.llm import block_labeller, tasks
from patronage.llm import documents as docs
from patronage.llm.block_labeller import Weights
from patronage.llm.page_blocks import parse_blocks
from patronage.llm.page_lessons import SyntheticPageGenerator, self_labelled
from patronage.llm.words import encode_utf8

_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on a bounded sample of pages and synthetic pages built from their text.

    The sample is the first ``sample_pages`` pages in hash order among those of at most
    ``page_bytes``. The size limit applies only to training; extraction reads every page in full.
    """

    sample_pages: int = 256
    page_bytes: int = 256 << 10
    made_up_pages: int = 2048
    epochs: int = 4
    seed: int = 0


def train_labeller(
    pages: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Weights:
    """Train the labeller on the ``html`` column. Empty input trains on synthetic pages only."""
    eligible = pages.select("html").filter(
        F.octet_length("html").between(1, config.page_bytes)
    )
    hashed = eligible.select(F.xxhash64("html").alias("key"), "html")
    # Find the cutoff from the keys alone, so that each task does not send its own top N full pages.
    max_key = scalar(
        hashed.select("key").orderBy("key").limit(config.sample_pages), "max(key)"
    )
    sample = sorted(hashed.filter(F.col("key") <= max_key).distinct().collect())
    parsed = [parse_blocks(row.html) for row in sample]
    prose = [
        block.text for blocks in parsed for block in blocks if not block.link_share
    ]
    generator = SyntheticPageGenerator(prose, config.seed)
    examples = [generator.lesson() for _ in range(config.made_up_pages)]
    examples += filter(None, map(self_labelled, parsed))
    return block_labeller.train(examples, config.epochs, config.seed)


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text``, ``n_blocks`` and ``n_main_blocks`` per page.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are joined with a blank line. Scripts, styles and hidden elements are excluded. A page with no
    main text or null ``html`` gives an empty string. Ids and URLs pass through unchanged, including
    nulls and duplicates. No shuffle is required.
    """
    broadcast_weights = pages.sparkSession.sparkContext.broadcast(weights)

    def extract_chunk(chunk: pa.RecordBatch) -> tasks.Columns:
        parsed = [
            parse_blocks(html.decode("utf-8-sig", "replace"))
            for html in encode_utf8(chunk["html"])
        ]
        lengths = [len(blocks) for blocks in parsed]
        labels = np.split(
            block_labeller.label(broadcast_weights.value, parsed),
            np.cumsum(lengths)[:-1],
        )
        main_blocks = [
            list(compress(*page)) for page in zip(parsed, labels, strict=True)
        ]
        return docs.chunk_to_columns(chunk) | {
            "text": [
                "\n\n".join(block.text for block in blocks) for blocks in main_blocks
            ],
            "n_blocks": lengths,
            "n_main_blocks": [len(blocks) for blocks in main_blocks],
        }

    return tasks.map_chunks(
        pages.select(
            *aliased_columns(
                page_id="bigint(page_id)", url="string(url)", html="string(html)"
            )
        ),
        extract_chunk,
        "page_id long, url string, text string, n_blocks long, n_main_blocks long",
        _CHUNK_BYTES,
    )
