"""Invented documents for the tests of corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, shard string"

SYLLABLES = {
    "en": ["the", "ing", "er", "th", "ou", "nd", "wh", "ly"],
    "de": ["sch", "ung", "ein", "ch", "keit", "ver", "tz", "ü"],
    "fr": ["eau", "tion", "é", "oi", "que", "ment", "è", "ai"],
}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words)) + "."


def documents(n: int = 120, seed: int = 1, words: int = 60) -> list[tuple]:
    """Made-up documents with odd ones: null and empty texts, no letters, copies, a repeated row,
    a null id, source and language, and two extra columns named like results."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(sorted(SYLLABLES))
        rows.append((i, sentence(rng, lang, rng.randint(1, words)), lang, f"s{i % 4 if i % 3 else 0}", 1, "x", "y"))
    rows += [
        (n, None, "en", "s1", None, None, None), (n + 1, "", "de", None, 0, "x", "y"), (n + 2, "12 !? \n\t --", None, "s2", 3, "x", "y"),
        (n + 3, rows[0][1], "en", "s0", 1, "x", "y"), (n + 4, rows[0][1], None, None, 1, "x", "y"), rows[5], rows[5],
        (None, rows[7][1], "fr", "s1", 1, "x", "y"), (n + 5, "word", "en", "s3", 4, "x", "y"),
    ]
    return rows
