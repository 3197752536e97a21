import random

import pytest

DOCS = "doc_id long, text string, n_lines string, id string, bits int"
"""Two real columns and three whose names clash with those that operators use inside or return."""

WORDS = "the of and river stone walks Anna 12 km über naïve 字 green quickly under seven".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents: copies, near copies, shared lines, repeated rows, null ids, null, empty and long texts."""
    rng = random.Random(7)
    texts = ["\n".join(sentence(rng, rng.randrange(3, 60)) for _ in range(rng.randrange(1, 6))) for _ in range(40)]
    shared = "Shared line of a footer"
    rows = [(i, t if i % 3 else f"{t}\n {shared.upper() if i % 2 else shared}\t") for i, t in enumerate(texts)]
    rows += [(100, texts[4]), (101, texts[4] + " end"), (102, None), (103, ""), (104, " \n\t\n "), (105, "one two")]
    rows += [(106, sentence(rng, 9000)), (107, texts[5]), (107, texts[5]), (None, texts[5]), (None, None), (108, "x" * 5000)]
    return rows


@pytest.fixture(scope="session")
def docs(spark, odd_rows):
    return spark.createDataFrame([(*r, "a", "b", 1) for r in odd_rows], DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
