"""Small document tables with the cases every operator has to bear."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, n long, score double, key string"  # the last three clash with names operators use


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Invented texts: null, empty, blank, one word, very long, exact and near copies, ties."""
    draw = random.Random(3)

    def word() -> str:
        return "".join(draw.choice(["ba", "lo", "mi", "ter", "us", "én"]) for _ in range(draw.randint(1, 4)))

    base = [word() for _ in range(150)]
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "One", 4: "one", 5: "a b", 6: " ".join(word() for _ in range(30_000))}
    for i in range(10, 40):  # copies with up to three words changed
        words = list(base)
        for _ in range(i % 4):
            words[draw.randrange(150)] = word()
        out[i] = " ".join(words)
    out[40], out[41] = out[10], out[10].upper()
    for i in range(50, 80):
        out[i] = "\n".join(" ".join(word() for _ in range(12)) + "." for _ in range(draw.randint(1, 20)))
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, 1, 0.5, "x") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
