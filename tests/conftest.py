import os

import pytest

from cellcohort.session import build_session
from tests.studies import make_edge_case_study, write_study


def pytest_addoption(parser):
    parser.addoption(
        "--study",
        action="append",
        help="run the query tests on this folder of TEST_DATA_DIR instead of the usual three",
    )


def pytest_generate_tests(metafunc):
    if "study" in metafunc.fixturenames:
        names = metafunc.config.getoption("study", None) or [
            "sf0.001",
            "awkward",
            "empty",
        ]
        metafunc.parametrize("study", names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "cellcohort-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def built_studies(tmp_path_factory) -> dict[str, str]:
    return {
        "awkward": write_study(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_study()
        ),
        "empty": write_study(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def study(request, built_studies) -> str:
    """Return a study directory: by default the smallest provided, edge-case or empty dataset."""
    return (
        built_studies.get(request.param)
        or f"{os.environ['TEST_DATA_DIR']}/{request.param}"
    )


@pytest.fixture(scope="session")
def small_study() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_study() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"
