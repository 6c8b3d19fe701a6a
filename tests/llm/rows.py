"""Small document tables for tests, with the odd rows that every operator must take."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Made-up words; the rare accents and the tab test that only the stated characters split words.
VOCABULARY = ["Sea", "sand", "été", "ÉTÉ", "old", "boat", "42", "the", "of", "a", "wind-swept", "x\ty",
              "harbour", "gull", "rope", "über", "mast", "tide", "salt", "keel"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def documents(spark, texts, **extra):
    """A table of ``texts`` with ids from 0; every third row has no source or language."""
    rows = [(i, t, None if i % 3 == 2 else "en", None if i % 3 == 2 else f"s{i % 4}",
             len(t) if t is not None else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
