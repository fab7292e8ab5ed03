"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpora import create_text_df


@pytest.fixture
def no_documents(spark):
    return create_text_df(spark, [])
