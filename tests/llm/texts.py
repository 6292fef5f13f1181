"""Helpers for building test documents. All text is synthetic, generated from random syllables."""

from __future__ import annotations

import random

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "xa": "ka ri mo tu ne shi ga po".split(),
    "xb": "über ach en sch ung lich ß ter".split(),
    "xc": "да ни ко ст ра ве жи ло".split(),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "xa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def documents(spark, texts):
    """Create a documents DataFrame from a mapping of document ID to text."""
    return make_df(spark, "doc_id long, text string", list(texts.items()))


def collect_by_id(df, *columns, key="doc_id"):
    """Collect a dict from ``key`` to the column value, or to a tuple for multiple columns."""
    rows = df.select(key, *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
