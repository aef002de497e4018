"""Small document tables for the corpus operators."""

import pytest


@pytest.fixture
def documents(spark):
    """Make a documents table from texts; ids count up from 0, extra columns have clashing names."""
    def make(*texts):
        return spark.createDataFrame([(i, t, "en", "made up", 0, "clash") for i, t in enumerate(texts)],
                                     "doc_id long, text string, lang string, source string, n_chars long, kept string")
    return make
