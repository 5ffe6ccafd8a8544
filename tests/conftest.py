import os
from contextlib import contextmanager

import pytest
from hypothesis import settings
from mienframe.session import build_session
from tests.support.awkward import write_edge_case_project

pytest.register_assert_rewrite("tests.support.compare")

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="project folder within TEST_DATA_DIR"
    )


@pytest.fixture(scope="session")
def spark():
    # The JVM derives its file name encoding from the locale at startup.
    os.environ["LC_ALL"] = "C.UTF-8"
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Unix domain sockets reduce Python worker latency; the socket path must be short.
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.python.unix.domain.socket.dir": "/tmp",
        # Use a fractional UTC offset to check that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    # Retry failed tasks once, to mimic task retries on a cluster.
    session = build_session("local[*,2]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_project(pytestconfig):
    """Return a project directory with enough rows for training."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample projects.",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], pytestconfig.getoption("sample", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward_project(tmp_path_factory, sample_project):
    """Create a small project directory containing every kind of edge-case row."""
    return write_edge_case_project(tmp_path_factory.mktemp("awkward"), sample_project)


@pytest.fixture(scope="session", params=["sample_project", "awkward_project"])
def project(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path):
    """Return an output path that requires URI escaping."""
    return str(tmp_path / "out put é")


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(options):
        original_conf = {key: spark.conf.get(key) for key in options}
        for key, value in options.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf
