"""Small, invented documents with the odd cases that every operator must handle."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_tokens string, id string, content string"


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def odd_texts() -> list[str | None]:
    """Made-up texts: missing, empty, blank, very long, repeated, with symbols and rare white space."""
    pick = random.Random(5)
    words = ["the", "of", "and", "river", "Stone,", "it's", "naïve", "straße.", "x|y", "<|endoftext|>", "12", "%%", "ünder", "語言", "a b", "été"]
    text = lambda n: "".join(pick.choice(words) + pick.choice([" ", " ", " ", "\n", "\t ", "\r\n", "  ", "\x0b", "\x1f"]) for _ in range(n))
    long = text(30_000)
    return [None, "", " \n\t ", "one", "one two", long, long, "x" * 200_000, *(text(pick.randrange(1, 400)) for _ in range(60)), "same line\nsame line\n\n \nsame line", "a b c a b c a b", "a a a a a", "|||"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts with a missing id, repeated rows and columns whose names the operators also use."""
    rows = [(i * 7 % 1000 - 3, t, "en", "s", None, "clash", "clash", "clash") for i, t in enumerate(odd_texts())]
    rows += [(None, "no id here", None, None, None, None, None, None), rows[10], rows[10]]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
