"""Small document tables with odd rows: NULLs, empty and repeated texts, ties,
very long words and columns whose names clash with those of the results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, kept string, size string"


def odd_texts() -> list[str | None]:
    """Made-up texts: random words from a small stock, with copies and edits."""
    random.seed(5)
    stock = ["the", "Of", "and", "é", "ß", "naïve", "x1", "#tag", "a|b", "\U0001f600", "don't", "İ", "end."]
    texts: list[str | None] = [None, "", " ", "\n\n", "one", "One", "one two", "\t tab joined\x0bfeed ", "x" * 3000, "\0 \0"]
    for size in (3, 7, 40, 60, 120, 400):
        words = [random.choice(stock) + random.choice(["", "", "s", "ly", str(size)]) for _ in range(size)]
        text = " ".join(w + ("\n" if i % 9 == 8 else "") for i, w in enumerate(words))
        texts += [text, text, text.upper(), text + " tail", "head " + text + "\n" + text]
    texts.append("the same line\n" * 40)
    texts.append(" ".join(f"word{i % 997}" for i in range(30_000)))
    return texts


@pytest.fixture(scope="session")
def odd_documents(spark) -> DataFrame:
    rows = [(i * 3 + 1, text, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}",
             None if text is None else len(text), i, "no", None) for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
