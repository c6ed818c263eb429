from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sightcount.session import build_session
from tests.odd_tables import odd_tables
from tests.support import write_tables

_OUTCOME_KEY = pytest.StashKey[Future]()


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run all of a module's ``concurrent`` tests in a thread pool when the first one is called.

    Running small Spark jobs one at a time would leave cores idle.
    """
    if not _is_concurrent(pyfuncitem):
        return None
    if _OUTCOME_KEY not in pyfuncitem.stash:
        cases = [
            item
            for item in pyfuncitem.session.items
            if item.module is pyfuncitem.module
        ]
        with ThreadPoolExecutor(max_workers=5) as pool:
            for case in filter(_is_concurrent, cases):
                case.stash[_OUTCOME_KEY] = pool.submit(
                    case.function, *_resolve_test_arguments(case, pyfuncitem)
                )
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True


def _is_concurrent(case: pytest.Function) -> bool:
    """Return whether a test is marked ``concurrent``.

    A module-level marker applies only to tests that use ``spark`` and not ``monkeypatch``.
    """
    if any(mark.name == "concurrent" for mark in case.own_markers):
        return True
    is_eligible = (
        "spark" in case.fixturenames and "monkeypatch" not in case.fixturenames
    )
    return is_eligible and case.get_closest_marker("concurrent") is not None


def _resolve_test_arguments(case: pytest.Function, first_case: pytest.Function) -> list:
    """Resolve a test's arguments: its own parameters and temp folder, plus fixtures from ``first_case``."""
    get_fixture = first_case._request.getfixturevalue
    tmp_dir = get_fixture("tmp_path_factory").mktemp("case")
    case_args = {"tmp_path": tmp_dir, "out": str(tmp_dir / "out")}
    case_args |= case.callspec.params if hasattr(case, "callspec") else {}
    param_names = signature(case.function).parameters
    return [
        case_args[name] if name in case_args else get_fixture(name)
        for name in param_names
    ]


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session that retries a failed task once, to mimic a cluster.

    Its time zone observes daylight saving, to expose results that depend on the session time zone.
    """
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(
        "sightcount tests", "local[*, 2]", shuffle_partitions=8, conf=conf
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables())


@pytest.fixture
def out(tmp_path: Path) -> str:
    """Return a job output path that doesn't exist yet."""
    return str(tmp_path / "out")
