import os

import pytest

# Rows made up for the tests: nulls, empty and repeated texts, odd white
# space, repeated rows, and columns whose names the jobs use themselves.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "one", "Ünï cödé wörds ½ ² ſ K", "a\x0bb\x0cc\x1cd e f",
    "the same line\nthe same line\n\nthe same line\n", "x " * 300, "<|endoftext|> It's 12,5 don't <|ENDOFTEXT|> ÉCOLE!!!",
    " ".join(f"word{i}" for i in range(3000)), " ".join(f"word{i}" for i in range(20, 60)), "nót composed",
]


@pytest.fixture(scope="session")
def documents(spark):
    """The smallest documents table with the odd rows added, as a DataFrame and as rows."""
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    docs = docs.select("doc_id", "text", "lang", "source")
    odd = [(10_000 + i, t, None if i % 3 else "en", None if i % 2 else "src1") for i, t in enumerate(ODD_TEXTS)]
    odd += [odd[3], odd[10]]
    extra = spark.createDataFrame(odd, docs.schema)
    return docs.unionByName(extra).selectExpr("*", "1 AS n_words", "'x' AS row", "2 AS size", "3 AS times").cache()


@pytest.fixture(scope="session")
def rows(documents):
    return documents.collect()


@pytest.fixture()
def folder(tmp_path):
    return f"{tmp_path}/job"
