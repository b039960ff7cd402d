"""Documents with every odd case the text operators must handle."""

import random

import pytest

# Invented words and texts, made up for these tests.
WORDS = [f"{a}{b}" for a in ("lor", "mip", "dol", "sit", "am", "con", "sec", "tet")
         for b in ("em", "sum", "or", "et", "ur", "adi", "elit", "o")]


def invented(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Copies, near copies, shared passages, nulls, empty and very long texts, repeated rows."""
    long, shared = invented(1, 3000), invented(2, 40)
    base = invented(3, 120)
    edited = base.split()
    edited[60] = "changed"
    texts = [
        (1, base, "en", "a"), (2, base.replace(" ", "\n", 5), "en", "a"),
        (3, " ".join(edited), "en", "b"), (4, None, "en", "b"), (5, "", None, None),
        (6, " \t\n", "de", "b"), (7, long, "de", "b"), (8, f"{long} end", "de", None),
        (9, f"{invented(4, 30)} {shared} {invented(5, 30)}", "en", "a"),
        (10, f"{invented(6, 25)}\n{shared}\n{invented(7, 25)}", "en", "a"),
        (11, "de de " * 90, "en", "c"), (12, "Only THREE words", "en", "c"),
        (13, "only three words", "en", "c"), (14, "*** 12 !!", "en", "c"), (15, "ü", "de", "c"),
        (16, base, "en", "a"), (16, base, "en", "a"), (None, base, None, "a"),
    ]
    return spark.createDataFrame(texts, "doc_id bigint, text string, lang string, source string"
                                 ).repartition(3)


@pytest.fixture(scope="session")
def unique_docs(odd_docs):
    """The same texts with one row for every doc_id, as brute-force checks expect."""
    return odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
