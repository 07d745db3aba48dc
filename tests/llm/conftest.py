"""Small documents that the tests of the corpus operators share."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, length long, key string, kept string"


def made_up_texts() -> list[str | None]:
    """Invented texts: prose, copies, near copies, junk, odd white space, nulls and one very long text."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdeéßñ", k=draw.randint(1, 9))) for _ in range(900)] + ["it's", "Ab1,2", "x.", "&&&"]
    prose = [" ".join(draw.choices(words, k=draw.choice([1, 2, 3, 8, 30, 200]))) for _ in range(120)]
    near = [p.replace(" ", " a ", 1) for p in prose[:15] if len(p) > 500]
    odd = [None, "", " ", "\n", "  two  spaces \n\n and\tmore\x0b ends ", "a b c\x1cd\x85e", "I'LL don't '' 's",
           "aaaa" * 900, "ab" * 1501, "é ́x ẞ İ Σς", "\x00 0 \x00", "<|endoftext|> x<|endoftext|>y",
           "🙂🙂 🙂", "x " * 9000]
    return prose + prose[:20] + near + odd + [None, ""]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with columns whose names clash with those that operators add; some metadata is null."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, len(t) if t and i % 7 else None, -1, "k", "?")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
