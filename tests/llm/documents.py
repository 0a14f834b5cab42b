"""Small corpora that the tests of the text operators share; all text is made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts, sources=None, extra=None):
    """Documents with ids in the order given; ``extra`` adds constant columns whose names may clash."""
    rows = [(i, t, "en", sources[i] if sources else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for name in extra or ():
        df = df.selectExpr("*", f"'other' AS {name}")
    return df


def babble(seed, words, vocabulary=400):
    """Repeatable prose of invented words."""
    rng = random.Random(seed)
    stems = ["ba", "ko", "ri", "Tu", "né", "ßo", "la", "mi", "zu", "da"]
    pool = ["".join(rng.choice(stems) for _ in range(1 + i % 4)) for i in range(vocabulary)]
    return "".join(rng.choice(pool) + rng.choice([" ", " ", " ", " ", "\n", ". ", "\t"]) for _ in range(words))


#: Texts at the edges of what the operators accept.
ODD = [None, "", " ", "\n\n", "a", "a b", "\x1c\x85\xa0", "é é é é", "a " * 3000, None, ""]
