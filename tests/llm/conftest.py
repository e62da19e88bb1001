import os
from pathlib import Path

import pytest

# Spark's Python workers import the operators by name
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a table of documents from texts; doc_ids count from 0.  All texts in these tests are made up."""

    def make(texts, sources=None):
        rows = [(i, t, None, sources[i] if sources else None, None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return make
