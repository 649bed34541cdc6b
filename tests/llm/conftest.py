"""Small documents, made up for the tests, with the odd rows that real tables hold."""

import random

import pytest

DOC_SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, size long, block int, shard string"


@pytest.fixture(scope="session")
def corpus():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, long_ = prose(60), prose(4000)
    texts = [prose(rng.randint(30, 200)) for _ in range(40)]
    texts += [texts[3], texts[3], texts[3] + " \n" + prose(4), prose(80) + " " + passage + "\n" + prose(50), passage, "é" + passage[5:] + "ü",
              long_, long_ + " end", prose(30) + "\n" + long_[300:900], None, "", " \t\n", "one", "two words", "one", "ha " * 300,
              "same line here\n" * 40, "x" * 700, "ß€😀 " * 60, prose(12), prose(13)]
    return [(i * 3 + 1, t, [None, "a", "b", "ä"][i % 4] if i % 3 else "hot") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus with further columns, whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, None, None, 7, 3, "x") for i, t, s in corpus], DOC_SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)
