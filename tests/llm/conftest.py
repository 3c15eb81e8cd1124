"""Small document tables with odd rows; all texts are made up for the tests."""

import os

import pytest

LONG = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty"

TEXTS = [
    None, "", " \n\t ", "a", "Hello, world! It's 12:30.\n\nBye  now ", LONG, LONG.title(), LONG + " more", "x" * 3000,
    "日本語 text\x1cwith ½ odd spaces 😀", "<|endoftext|> inside\n <|endoftext|>", "\\ <|im_end|> \\<|", (LONG + "\n") * 200,
]

SCHEMA = "doc_id bigint, text string, lang string, source string, kept string, id bigint"


@pytest.fixture()
def docs(spark):
    """Odd texts, with columns whose names the operators use themselves."""
    rows = [(i, text, None if i % 3 else "en", None if i % 4 else "web", "no", None) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def byte_vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
