"""Extract the main text of web pages by classifying blocks with a bidirectional LSTM.

Each leaf block is encoded as a feature vector of its tag path and hashed words, then labelled in
the context of the whole page. See Leonhardt et al., "Boilerplate Removal using a Neural Sequence
Labeling Model" (2020).

Training labels are inferred from semantic markup, so no manual annotation is needed. Some pages are
also included with that markup stripped, so the network learns not to depend on it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, compress, pairwise
from random import Random
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, octet_length

from starloom.llm.batches import (
    Batches,
    split_batches_by_bytes,
    sizes_to_offsets,
    map_batches,
)
from starloom.llm.html_blocks import (
    CONTENT_TOKENS,
    BOILERPLATE_TOKENS,
    Block,
    leaf_blocks,
    infer_markup_labels,
)
from starloom.llm.lstm import SequenceLabeller
from starloom.llm.page_layouts import SyntheticPageGenerator
from starloom.llm.sampling import bounded_sample

PATH_TOKENS = 256
WORD_BUCKETS = 32

# Bias term, text length, link density, and whether the text ends with sentence punctuation.
_NUMERIC_FEATURE_COUNT = 4
_MARKUP_DROPOUT_RATE = 0.25
_BATCH_BYTES = 2 << 20
_BLOCKS_PER_BATCH = 4096


@dataclass(frozen=True)
class BlockLabeller:
    """Block classifier holding the network and a mapping from path token to feature index."""

    columns: dict[str, int]
    network: SequenceLabeller

    @classmethod
    def fit(
        cls, pages_df: DataFrame, sample_size: int = 300, max_page_bytes: int = 200_000
    ) -> BlockLabeller:
        """Sample `sample_size` pages and train on those whose `html` fits in `max_page_bytes`."""
        sample_df = bounded_sample(
            _select_pages(pages_df), sample_size, "page_id", "url"
        )
        small_pages_df = sample_df.where(octet_length("html") <= max_page_bytes)
        return cls.from_html(sorted(page.html for page in small_pages_df.collect()))

    @classmethod
    def from_html(
        cls, pages: Sequence[str], num_synthetic_pages: int = 900, epochs: int = 8
    ) -> BlockLabeller:
        """Train on `pages`, which may be empty, plus synthetic pages generated from their words."""
        rng, parsed = Random(0), list(map(leaf_blocks, pages))
        generator = SyntheticPageGenerator(
            " ".join(block.text for block in chain(*parsed)).split(), rng
        )
        parsed += [leaf_blocks(generator.page()) for _ in range(num_synthetic_pages)]
        examples = [
            (blocks, labels)
            for blocks in parsed
            if (labels := infer_markup_labels(blocks))
        ]
        dropout_examples = rng.sample(
            examples, int(_MARKUP_DROPOUT_RATE * len(examples))
        )
        examples += [
            _strip_semantic_markup(blocks, labels)
            for blocks, labels in dropout_examples
        ]

        token_counts = Counter(
            token for block in chain(*parsed) for token in sorted(block.path)
        )
        tokens = dict.fromkeys(
            [
                *sorted(CONTENT_TOKENS | BOILERPLATE_TOKENS),
                *dict(token_counts.most_common()),
            ]
        )
        token_indices = dict(zip(tokens, range(PATH_TOKENS)))
        model = cls(
            token_indices,
            SequenceLabeller.untrained(
                len(token_indices) + WORD_BUCKETS + _NUMERIC_FEATURE_COUNT
            ),
        )
        training_data = [
            (model._vectors(blocks), np.float32(labels)) for blocks, labels in examples
        ]
        model.network.fit(training_data, epochs)
        return model

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Return `page_id`, `url` and `text`: the main blocks of the full `html`, one per line.

        Pages that are null, empty or have no main content yield empty text. Malformed HTML is
        parsed on a best-effort basis. Null and duplicate IDs and URLs pass through unchanged.
        Empty input returns an empty DataFrame.
        """

        def extract_batches(batches: Batches) -> Iterator[list]:
            for batch in split_batches_by_bytes(batches, "html", _BATCH_BYTES):
                yield [
                    batch["page_id"],
                    batch["url"],
                    self.main_texts(batch["html"].to_pylist()),
                ]

        return map_batches(
            _select_pages(pages_df),
            extract_batches,
            "page_id long, url string, text string",
        )

    def main_texts(self, pages: Sequence[str]) -> list[str]:
        """Extract the main text of each page in a small batch."""
        parsed = list(map(leaf_blocks, pages))
        blocks = list(chain(*parsed))
        lengths = np.array([len(page) for page in parsed])
        if not blocks:
            return [""] * len(pages)
        embeddings = [
            self.network.embed(self._vectors(blocks[start : start + _BLOCKS_PER_BATCH]))
            for start in range(0, len(blocks), _BLOCKS_PER_BATCH)
        ]
        is_main = self.network.logits(np.vstack(embeddings), lengths) > 0
        return [
            "\n".join(
                block.text for block in compress(blocks[start:end], is_main[start:end])
            )
            for start, end in pairwise(sizes_to_offsets(lengths))
        ]

    def _vectors(self, blocks: Sequence[Block]) -> np.ndarray:
        path_to_row: dict[frozenset[str], int] = {}
        path_rows = [
            path_to_row.setdefault(block.path, len(path_to_row)) for block in blocks
        ]
        path_features = np.zeros((len(path_to_row), len(self.columns)), np.float32)
        for row, path in zip(path_features, path_to_row):
            row[[self.columns[token] for token in path if token in self.columns]] = 1

        words = [block.text.encode().lower().split() for block in blocks]
        word_counts = np.array([len(block_words) for block_words in words])
        buckets = np.fromiter(map(crc32, chain(*words)), np.int64) % WORD_BUCKETS
        flat_indices = (
            np.arange(len(blocks)).repeat(word_counts) * WORD_BUCKETS + buckets
        )
        bucket_counts = np.bincount(
            flat_indices, minlength=len(blocks) * WORD_BUCKETS
        ).reshape(len(blocks), -1)

        numeric_features = [
            np.ones(len(blocks)),
            np.tanh(np.log(word_counts) / 4),
            [block.link_share for block in blocks],
            [block.text.endswith((".", "!", "?", "。")) for block in blocks],
        ]
        features = (
            path_features[path_rows],
            bucket_counts / word_counts[:, None],
            np.column_stack(numeric_features),
        )
        return np.hstack(features, dtype=np.float32)


def _strip_semantic_markup(
    blocks: list[Block], labels: list[bool]
) -> tuple[list[Block], list[bool]]:
    """Replace the semantic markup in each block's path with a plain `div`.

    Boilerplate that would become indistinguishable from body text is dropped, since it would only
    add label noise and teach the network to drop paragraphs at random.
    """
    stripped = []
    for block, is_main in zip(blocks, labels):
        path = {
            token
            for token in block.path - CONTENT_TOKENS - BOILERPLATE_TOKENS
            if not token.startswith(".")
        }
        if is_main or block.link_share > 0.5 or path <= {"div", "span"}:
            stripped.append((block._replace(path=frozenset({"div", *path})), is_main))
    return [block for block, _ in stripped], [is_main for _, is_main in stripped]


def _select_pages(pages_df: DataFrame) -> DataFrame:
    html = make_valid_utf8(coalesce("html", lit(""))).alias("html")
    return pages_df.select(col("page_id").cast("long"), "url", html)
