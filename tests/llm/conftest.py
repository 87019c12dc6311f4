import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size int, n_tokens string, score double"


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls everywhere, empty and long texts, repeated rows and clashing column names."""
    long_text = " ".join(f"word{i % 997} and,  more\n" for i in range(20_000))
    texts = [None, "", " \n ", "one", "Don't stop. We'll go <|endoftext|> on", long_text, "a b c d e f g h", "a b c d e f g h", "Ünï ΑΣ 日本 ½ é"]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, 7, "x", None) for i, t in enumerate(texts)]
    rows += [rows[6], rows[6], (None, "no id here", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
