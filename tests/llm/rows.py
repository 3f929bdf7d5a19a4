"""Small made-up corpora with the odd rows that real ones have."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Everything a text can be besides ordinary prose.
ODD_TEXTS = [None, "", " \t\n", "one", "  ", "café \U0001f600 naïve\x00 end", "a" * 700, "line\n\nline\n"]


def corpus(seed: int = 1, size: int = 60, words: int = 40) -> list[tuple[int, str | None]]:
    """Made-up texts over few words that share passages, with exact copies and odd ones."""
    rng = random.Random(seed)
    vocabulary = ["tin", "oak", "river", "été", "blue", "ox", "seven", "lamp"]
    passages = [" ".join(rng.choices(vocabulary, k=words)) for _ in range(6)]
    texts = list(ODD_TEXTS)
    while len(texts) < size:
        parts = [rng.choice(passages)[rng.randrange(40):] if rng.random() < 0.4 else " ".join(rng.choices(vocabulary, k=rng.randrange(1, words)))
                 for _ in range(rng.randrange(1, 5))]
        texts.append(rng.choice(texts) if rng.random() < 0.2 else rng.choice([" ", "\n", "  "]).join(parts))
    rng.shuffle(texts)
    return [(7 * i - 20, t) for i, t in enumerate(texts)]


def frame(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
