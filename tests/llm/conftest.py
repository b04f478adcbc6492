import os

import pytest

COLUMNS = "doc_id long, text string, lang string, n_words string, _rank string, spans string"


@pytest.fixture()
def odd(spark):
    """Made-up rows: nulls, no letters, repeats, a long text, and extra columns whose names clash."""
    words = [f"w{i % 997}x{i % 13}" for i in range(3000)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:200])), (2, " ".join(words[:200])), (3, None), (4, ""), (5, " \n\t "),
            (6, "12 34 !?"), (None, "one row has no id"), (None, " ".join(words[5:80])), (7, "été  où\r\n\tça va"), (8, "a " * 70)]
    return spark.createDataFrame([(i, t, None, "x", "x", "x") for i, t in rows], COLUMNS)


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
