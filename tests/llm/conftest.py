import os

import pytest

WORDS = "the of and to in is that for on with as it by at this from or an be are was not have one all which more data".split()


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def rows():
    """Documents made up for the tests: copies, near copies, repeated rows, empty, NULL, long and odd texts."""
    import random

    random.seed(5)
    prose = [" ".join(random.choices(WORDS, k=random.randint(60, 400))) + ".\n" for _ in range(40)]
    near = prose[0].split(" ")
    near[30] = "changed"
    texts = [
        *prose, prose[1], prose[1], prose[2] + "tail", " ".join(near), prose[3][:500] + " own words here", "x" * 900, "x" * 900 + "y",
        None, "", "", " \n\t ", "é" * 700, "über " * 150, "a  b\n\n c", "<s> <|endoftext|> \x00 ▁ 😀", "Released under the MIT License.",
        "GNU general-public LICENSE, cc by 4.0; CC BY", "# $ % " * 60, " ".join(random.choices(WORDS, k=30_000)),
    ]
    data = [(n, t, f"source{n % 3}", n) for n, t in enumerate(texts)]
    return [*data, data[4], (None, "no id", None, None), (None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The documents with extra columns whose names operators might use themselves."""
    return spark.createDataFrame(rows, "doc_id long, text string, document string, n long").repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
