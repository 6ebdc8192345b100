import pytest

from tillcast.llm.scratch import show_library

#: Made-up texts for the tests: rare white space, special strings, long runs, other scripts.
ODD_TEXTS = [None, "", " ", "a  b \n\n 'sun", " 's don't  we'll\n've", "x<|endoftext|>y !!<|endoftext|>", "\x1c a\x1cb", "a\xa0 b \xa0c",
             "日本語 テスト 🙂🙂", "  \t\n  ", "a" * 3000, "word " * 5000, "-" * 300 + "x", "İstanbul ẞ 1234", "a\r\nb", "same text", "same text"]


@pytest.fixture(scope="session", autouse=True)
def library(spark):
    return show_library(spark)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with repeated rows, a null source and columns that operators might use themselves."""
    rows = [(i, text, "en", None if i % 5 == 0 else f"s{i % 3}", -1, "x") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, lang string, source string, size int, target string")
