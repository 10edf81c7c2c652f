"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = "ka lo mi ne ru sa ti vo be da fu go pe ri zu an el or üs ñe".split()

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "row key tie copy part place number position order_0 fingerprint group chunk ids start length"
    " score predicted toxic kept identity stays documents a.b"
).split()


def prose(seed: int, words: int) -> str:
    """Generate text from synthetic words, with occasional punctuation and line breaks."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        for _ in range(words)
    )


def rude_prose(seed: int, words: int) -> str:
    """Generate text in which every twentieth word is a synthetic toxic term."""
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    tokens[::20] = [
        rng.choice(["grawlix", "grawlixes", "jarn", "quimp"]) for _ in tokens[::20]
    ]
    return " ".join(tokens)


def make_labelled_rows(count: int) -> list[tuple[int, str, int]]:
    """Return (doc_id, text, toxic) rows, with every fourth row labelled toxic."""
    return [
        (n, (prose if n % 4 else rude_prose)(n, 100), int(n % 4 == 0))
        for n in range(count)
    ]


def make_edge_case_rows() -> Rows:
    """Return ordinary documents mixed with null, blank, very long, unusual and duplicate ones."""
    edge_case_texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "Two  WORDS",
        "  it's x., y... 'LL don't\n\n  3.14,15 a.'s <|endoftext|>z ▁ a▁ b " + " " * 41,
        "ΟΔΟΣ İstanbul é ́x a b c 日本語のテキスト 🙂👩‍🌾 \x00 � \U000e0041",
        "ab" * 6000,
        prose(1, 900).replace(" ", ""),
        prose(2, 40_000),
    ]
    return [
        *[(doc_id, prose(doc_id, 5 + 7 * doc_id)) for doc_id in range(3, 60)],
        *enumerate(edge_case_texts, start=100),
        *[(200, prose(200, 50))] * 3,
        (201, prose(201, 30)),
        (201, prose(202, 40)),
        (None, prose(203, 20)),
        (None, prose(5, 40)),
        (None, None),
        (-7, prose(6, 47)),
        (2**62, prose(6, 47)),
    ]


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        lit(name).alias(name) for name in _CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.repartition(3).select(
        "*", *extra_cols, create_map(lit(1), lit(2)).alias("map")
    )


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
