import pytest

#: Odd rows, made up for the tests: nulls, blanks, repeats, one very long text, and columns
#: whose names the jobs use themselves.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, id string, label int, same string, words string"


def rows(*texts, start=0):
    return [(start + i, t, "en", "s", len(t or ""), "x", 1, None, "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    long_text = " ".join(f"word{i % 9000}" for i in range(30_000))
    data = rows(None, "", " \n\t ", "one", "two words", "two words", long_text, "\n\n", "ends here\n", "数据处理数据处理")
    data += [data[4], (None, "no id at all", None, None, None, None, None, None, None), (None,) * 9]
    return spark.createDataFrame(data, COLUMNS)


@pytest.fixture(scope="session")
def make_docs(spark):
    return lambda *texts: spark.createDataFrame(rows(*texts), COLUMNS)
