import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_id string, parts int, fingerprint int, epoch int"


@pytest.fixture
def documents(spark):
    """Makes documents of (doc_id, text[, source]) with extra columns whose
    names the operators use themselves."""

    def make(rows):
        rows = [(*row, "s")[:3] for row in rows]
        return spark.createDataFrame([(i, t, "en", s, len(t or ""), "kept", 7, 8, 9) for i, t, s in rows], SCHEMA)

    return make


@pytest.fixture
def odd_rows():
    """Made-up rows: nulls, empty and very long texts, repeated rows."""
    return [(None, "a text without an id"), (1, None), (2, ""), (3, " \n\t "), (4, "word " * 40_000), (5, "x" * 200_000), (6, "twice"), (6, "twice"), (7, "é ß 漢字   🙂")]
