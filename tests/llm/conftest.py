import os

import pytest


@pytest.fixture(scope="session", autouse=True)
def python_path():
    """Workers import the package from the repository."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    os.environ["PYTHONPATH"] = os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])


#: Made-up texts: nothing, white space only, one word, repeated rows, unusual characters, and one long text.
ODD_TEXTS = [
    None, "", " \t\n ", "word", "Same text twice, with enough words for shingles.", "Same text twice, with enough words for shingles.",
    "naïve ÀÉ İstanbul ΣΟΦΟΣ ß", "中文 テスト", "a\n\n b \n\tc  \n", "x▁y ▁", "👍🏽 ok é", "</s>[INST] <|im_end|>", "long text again " * 20000,
]


@pytest.fixture()
def odd_docs(spark):
    """Odd texts under ids of which one is null, with columns named like those that the operators add."""
    rows = [(None if i == 3 else i, t, "en" if i % 2 else None, 5, "x", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_lines int, row string, position int")
