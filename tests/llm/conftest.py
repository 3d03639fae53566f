"""Documents with odd rows, made up for the tests, shared by all operators' tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def document_texts() -> list[str | None]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, copied = prose(60), prose(90)
    texts = [None, "", " \n\t ", "one", copied, copied, copied + " end", "a  b \n c d  ", "'" * 70, "漢字 École İx \x1c \x00y"]
    texts += [f"{prose(30)} {shared} {prose(25)}" for _ in range(4)]
    texts += [prose(40) + "\n" + prose(3) * 9, "x" * 90_000, prose(9_000), shared + " " + shared]
    return texts + [prose(rng.randint(5, 80)) for _ in range(40)]


@pytest.fixture(scope="session")
def rows():
    return [(i * 7, t, ["en", None][i % 2], "s", len(t or "")) for i, t in enumerate(document_texts())]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
