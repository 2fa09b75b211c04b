"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.frames import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "no\N{NO-BREAK SPACE}break\x85here\x1c \x00 漢字 😀 e\N{COMBINING ACUTE ACCENT} İΣ",
    "It's <|endoftext|> they'll  \n\n 12,345 <|startoftext|>",
    "x" * 50_000,
]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "block bucket c0 c1 class copies count digest features key keys kept lane lot n_lines node "
    "original part payload_bytes place quality range rank row score size start weight a.b"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, words: int) -> str:
    """Generate text from random pseudo-words, with punctuation and line breaks."""
    syllables = "ba de fi go ku la me ni po ru sa te vi wo zu é".split()

    def generate_word() -> str:
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        return word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]

    return "".join(generate_word() for _ in range(words)).strip().capitalize()


def junk(rng: random.Random, words: int) -> str:
    """Generate low-quality text: symbol noise, a navigation menu, all caps or a repeated phrase."""
    base_words = prose(rng, words).split()
    return rng.choice(
        [
            " ".join(word + rng.choice("#$%&*") * 3 for word in base_words),
            " | ".join(base_words),
            " ".join(f"{word.upper()}!!" for word in base_words),
            " ".join(base_words[:3] * (words // 3)),
        ]
    )


def make_labelled_corpus(count: int, seed: int) -> list[tuple[str, int]]:
    """Generate ``(text, quality)`` pairs, about 25% of which are low quality."""
    rng = random.Random(seed)
    labels = [int(rng.random() > 0.25) for _ in range(count)]
    return [
        ((prose if label else junk)(rng, rng.randint(30, 300)), label)
        for label in labels
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])
