import logging
import os
from pathlib import Path

import pytest
from gradewell.operators import (
    components,
    running,
)
from gradewell.session import build_session
from tests.support.checks import Tables
from tests.support.odd_tables import generate_edge_case_rows, write_input_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="built",
        help="comma-separated job inputs: 'built', 'built:<seed>', 'empty' or a folder under TEST_DATA_DIR",
    )
    parser.addoption(
        "--small-limits",
        action="store_true",
        help="send every job down its paths for very large data",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables",
            metafunc.config.getoption("tables", "built").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark():
    return build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.log.level": "OFF"}
    )


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory):
    """Input tables for checking job output against exact expected results."""
    dataset, _, seed = request.param.partition(":")
    if dataset not in ("built", "empty"):
        return Tables(str(Path(os.environ["TEST_DATA_DIR"], dataset)))
    return Tables(
        write_input_tables(
            tmp_path_factory.mktemp(dataset),
            **(generate_edge_case_rows(int(seed or 1)) if dataset == "built" else {})
        )
    )


@pytest.fixture(scope="session")
def sample():
    """Realistic sample tables with enough signal to train a model."""
    return Tables(str(Path(os.environ["TEST_DATA_DIR"], "sf0.01")))
