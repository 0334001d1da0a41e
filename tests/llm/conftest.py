"""Fixtures for tokenizer files and edge-case documents."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import CLASHING_NAMES, EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.fail(
            "set TOKENIZER_DIR to the folder with the tokenizer files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return EDGE_CASE_ROWS with extra columns that collide with the operators' column names."""
    return documents(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CLASHING_NAMES, lit("mine"))
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
