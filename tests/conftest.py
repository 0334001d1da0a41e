"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from duetally.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def small(samples) -> str:
    return str(samples / "sf0.01")
