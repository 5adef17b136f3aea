import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with missing values, repeats and column names that operators use themselves."""
    line = "one two three four five six seven eight nine ten "
    body = " ".join(f"w{i}" for i in range(120))
    rows = [
        (1, body, "en", "a"),
        (2, body + "  ", "en", "a"),
        (3, body.replace("w60", "other"), "en", None),
        (4, None, None, "b"),
        (5, "", "de", "b"),
        (6, line * 40, "de", "a"),
        (7, "Straße 12 é 中文 <|endoftext|> ▁ \x00 \U0001f600 " * 3000, "de", "c"),
        (8, " \n\t ", None, None),
        (None, "a row without an id", "en", "a"),
        (9, "repeated row", "en", "c"),
        (9, "repeated row", "en", "c"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.withColumns({"kept": F.lit("x"), "row": F.lit(1), "node": F.lit(2), "digest": F.lit(3)})
