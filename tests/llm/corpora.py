"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

from stationcast.runtime.local import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "key copies decision size words seed stratum cutoffs counts node root group label hits score secrets "
    "fingerprint kept variant runs digest payload piece_ids n_words origin repeats Start dotted.name"
).split()


def random_text(seed, n_words):
    """Generate random text with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioulmnrstkpéñ", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows():
    """Return rows with nulls, empty and very long texts, special characters, and duplicate IDs, texts and rows."""
    return [
        (1, None, None, None),
        (2, "", "en", "web"),
        (3, " \t\n\x0b\x0c\r ", "en", ""),
        (4, random_text(4, 80), "en", "web"),
        (4, random_text(4, 80), "en", "web"),
        (4, random_text(5, 70), None, "books"),
        (None, random_text(4, 80), "en", "web"),
        (None, None, None, None),
        (-7, "﻿😀 ▁ naïve İß \x00 <|endoftext|> < > <s>  中文  \r\n" * 9, "zh", "😀"),
        (2**63 - 1, random_text(5, 70), "en", "￿"),
        (8, random_text(8, 60_000), "en", None),
        (9, "z" * 5000, "en", "web"),
        (10, "word", "en", "books"),
    ]


def documents(spark, rows, num_partitions=3):
    """Build a documents DataFrame from (doc_id, text) rows with optional language and source."""
    return create_small_df(
        spark, [(*row, "en", "web")[:4] for row in rows], DOCUMENTS_SCHEMA
    ).repartition(num_partitions)


def with_clashing_columns(df):
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS))


def count_rows(df, *columns):
    """Collect the rows of a DataFrame into a multiset."""
    return Counter(map(tuple, df.select(*(columns or "*")).collect()))
