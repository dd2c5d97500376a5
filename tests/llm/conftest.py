import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, component string, print string, kept int"


def make_docs(spark, rows):
    """Documents from ``(doc_id, text)`` or ``(doc_id, text, lang)``. The last
    columns bear names that operators use themselves."""
    return spark.createDataFrame(
        [(r[0], r[1], r[2] if len(r) > 2 else None, None, None, "x", "y", 7) for r in rows], SCHEMA)


# Rows that data may hold: null ids and texts, empty and blank texts, rows
# that repeat, ids that repeat with another text, and a very long text.
ODD = [(None, None), (None, "a text without an id"), (1, None), (2, ""), (3, " \n\t "), (4, "one two"), (4, "one two"),
       (5, "same id"), (5, "other text"), (6, "Ünïcödé 漢字 🎉 \x00"), (7, "word " * 60_000), (8, "x" * 300_000)]


@pytest.fixture()
def odd(spark):
    return make_docs(spark, ODD)


@pytest.fixture()
def empty(spark):
    return make_docs(spark, [])


@pytest.fixture(scope="session")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
