import pytest

#: Texts made up for the tests: nulls, empties, white space only, ties, repeats and a long one.
ODD_TEXTS = [
    None, "", " \t\n", "one", "one", "ONE", "one  two", "one two", "  lead and trail \n", "\n\nx  y   z",
    "tab\t after\x1c\x85 mixed \n spaces", "Grüße aus Köln, 東京 \U0001f600!", "<|endoftext|> is text",
    "it's we'll I'd 1234 ...!?", "12 34 -- !!", "word " * 3000,
]


@pytest.fixture
def odd_docs(spark):
    """(doc_id, text, source, lang) beside columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "en", float(i), "x", i)
            for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string, score double, _id string, part long")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)
