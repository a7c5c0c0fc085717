"""Small made-up documents for the training-data operators."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Prose with exact and near copies, shared passages, odd signs, and empty, null and long texts."""
    rng = random.Random(7)
    words = ["".join(rng.choices("aeilnorst", k=rng.randrange(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts: dict[int, str | None] = {i: prose(rng.randrange(20, 300)) for i in range(40)}
    for i in range(40, 50):
        copy = texts[i - 40].split()
        copy[len(copy) // 2] = "changed"
        texts[i] = " ".join(copy) if i % 2 else texts[i - 40]
    passage = prose(60)
    for i in range(50, 56):
        texts[i] = f"{prose(15)}\n{passage}\n{prose(15)}"
    return texts | {60: None, 61: "", 62: " \n\t ", 63: "one", 64: "a" * 3000, 65: "ab " * 700, 66: prose(20_000),
                    67: "Déjà vu, 日本語 <s>😀</s>\nsame line\nsame line\nsame line"}


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 5}", "x", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string, size long").repartition(4)
