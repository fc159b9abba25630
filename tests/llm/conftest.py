import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))

import corpus


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents with a column whose name clashes with the operators' own."""
    rows = [(i, t, -i) for i, t in corpus.documents()]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words long").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, n_words long")
