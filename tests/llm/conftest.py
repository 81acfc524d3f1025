import pytest


@pytest.fixture()
def documents(spark):
    """A maker of document tables with one more column than the jobs need, named like one of theirs."""
    def make(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars int, size string"
        return spark.createDataFrame([(i, text, lang, source, len(text or ""), "x") for i, text, lang, source in rows],
                                     schema)
    return make
