"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from labelmill.llm import recipe
from labelmill.llm.lattice import Vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return make_documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return recipe.vocabulary()
