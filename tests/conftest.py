"""Shared pytest fixtures."""

import os
from contextlib import contextmanager

import pytest

from musterbook.session import CHECKPOINT_SETTING, build_session
from musterbook.sinks.folders import Folder
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark SQL settings."""

    @contextmanager
    def override_conf(overrides):
        previous = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def stopping(monkeypatch):
    """Return a context manager that injects and expects a failure just after a table is staged."""
    original_rename = Folder._rename

    @contextmanager
    def inject_failure(table, after=0):
        allowed_renames = iter(range(after))

        def rename_or_fail(self, source, target):
            if (
                f"/.{table}.history/draft-" in source
                and next(allowed_renames, None) is None
            ):
                raise RuntimeError("stopped on purpose")
            original_rename(self, source, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Folder, "_rename", rename_or_fail)
            yield

    return inject_failure


@pytest.fixture
def executed(spark):
    """Return a function that runs an action and captures every physical plan Spark executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().reverseIterator()

    def capture_plans(action):
        spark.range(1).collect()
        baseline_id = list_executions().next().executionId()
        action()
        executions, plans = list_executions(), []
        while (
            executions.hasNext()
            and (execution := executions.next()).executionId() > baseline_id
        ):
            plans.append(execution.physicalPlanDescription())
        return plans

    return capture_plans


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def sample_tables(scale_factor):
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(data_dir, scale_factor)


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("messy"), made_up.generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
