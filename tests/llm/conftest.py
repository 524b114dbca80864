"""Small corpora that the tests build: ordinary prose-like rows and odd ones."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, line string"


def made_up_text(rng: random.Random, words: int, lines: int = 1) -> str:
    return "\n".join(" ".join(f"w{int(rng.paretovariate(0.7)) % 5000}" for _ in range(words)) for _ in range(lines))


def changed(rng: random.Random, text: str, words: int) -> str:
    parts = text.split(" ")
    for i in rng.sample(range(len(parts)), words):
        parts[i] = f"new{rng.randrange(10**6)}"
    return " ".join(parts)


def frame(spark, texts: list[str | None]):
    """Documents numbered from 1, with extra columns of names that operators use."""
    rows = [(i, t, None, None, len(t or ""), i, "extra") for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Texts with exact and near copies, repeated lines, and null, empty, blank,
    one-word, non-Latin and very long ones."""
    rng = random.Random(5)
    base = [made_up_text(rng, 30, 3) for _ in range(25)]
    odd = [None, "", "  \n\t ", "word", "a b c", "Ünïcode ÇA va bien ok", "中文 字符 🙂 done", made_up_text(rng, 20_000)]
    near = [changed(rng, t, 1) for t in base[:8]]
    return base + odd + near + base[:4] + odd[:5] + ["\n".join([base[9].split("\n")[0]] * 3)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return frame(spark, texts).cache()
