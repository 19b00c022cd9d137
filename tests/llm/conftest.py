import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: NULL, empty and blank texts, copies, near copies, repeats, and columns with clashing names."""
    base = " ".join(f"word{i * 7 % 97}x{i}" for i in range(120))
    texts = [
        None, "", " \t\n", "one", "One", "one two", base, base, base + " ", base.replace("word7x1 ", "Changed "),
        "start " + base, "the " * 300, "of the " * 40 + base[:400], "é Σας ß 日本 " * 30, "a b c d e f g h i j k l m n o p",
        "x a b c d e f g h i j k l m n o p y", base[200:700] + " tail", "<|endoftext|> it's 12 &amp;",
    ]
    rows = [(i, t, "en", "s", i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, size string, n long")
    return df.withColumns({"doc": F.lit(1), "id": F.lit(None).cast("int"), "digest": F.lit("d")})


@pytest.fixture(scope="session")
def texts(odd_docs):
    return {r.doc_id: r.text or "" for r in odd_docs.collect()}
