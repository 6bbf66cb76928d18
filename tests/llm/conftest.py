import pytest
from pyspark.sql import functions as F

#: Documents invented for the tests, odd ones among them.
TEXTS = [None, "", " ", "\n\n", "one", "the cat sat on the mat", "the cat sat on the mat", "Ünïcödé  wörds\tand 漢字 😀 ½²",
         "x" * 5000, "a b " * 3000, "don't  stop\r\n now 123,456", "the cat sat on the mat today", "<|endoftext|> is text", "\x1c　\xa0 ."]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, long and repeated texts; a null and a repeated id; extra columns named like results."""
    rows = [(i, t, None if i % 3 == 0 else "en", i) for i, t in enumerate(TEXTS)]
    rows += [(None, "no id", "en", 1), (5, TEXTS[5], "en", 5), (5, TEXTS[5], "en", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, extra long")
    return df.withColumns({n: F.lit(0) for n in ("ids", "Shard", "score", "length", "component_id", "kept", "spans")}).repartition(3)


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)
