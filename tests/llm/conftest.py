"""Rows that several tests of the text operators use. All texts are made up for the tests."""

import pytest

PROSE = " ".join(f"The cat{i} saw dog{i} near the tree{i}." for i in range(40))


@pytest.fixture
def prose() -> str:
    return PROSE


@pytest.fixture
def docs(spark):
    """Builds a documents table from (doc_id, text) rows, with a clashing extra column."""

    def build(rows):
        schema = "doc_id bigint, text string, rule string, score string, fingerprint_note string"
        return spark.createDataFrame([(i, text, "r", "s", "f") for i, text in rows], schema)

    return build
