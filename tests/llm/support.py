"""Synthetic corpora for testing the corpus operators."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismart.runtime import create_local_dataframe

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """key row rank value name digest owner offset block group size draw label score spans kept tokens length
start position document node shingles target copies prediction host path rule verdict variant""".split()


def random_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(seed: int, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, very long and duplicate texts, and null, duplicate, negative and extreme IDs."""
    long_text = random_text(1, 40_000)
    typical_text = random_text(2, 80)
    return [
        *[
            (9001, None),
            (9002, ""),
            (9003, " \t\n\x0b\x0c\r"),
            (9004, None),
            (None, None),
        ],
        *[(9005, long_text), (9006, long_text), (9007, long_text + " tail")],
        *[
            (9008, typical_text),
            (9008, typical_text),
            (9008, random_text(3, 80)),
            (None, typical_text),
            (None, random_text(4, 30)),
        ],
        *[(-(2**63), random_text(5, 40)), (2**63 - 1, random_text(5, 40))],
        *[
            (9009, typical_text.upper()),
            (9010, "Éé 漢字 🙂\u00a0x \x00" * 30),
            (9011, "one"),
        ],
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' column names, plus a map column with a dotted name."""
    extra_columns = {
        name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns({**extra_columns, "a.b": F.create_map(F.lit("k"), F.lit(1))})


def make_corpus(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    return with_conflicting_columns(create_local_dataframe(spark, rows, schema))


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))
