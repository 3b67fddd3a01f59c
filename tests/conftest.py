from __future__ import annotations

import os
import uuid

import pytest

from sharechatter.session import build_session
from sharechatter.sources.commits import CommitLog
from sharechatter.sources.journal import Journal
from sharechatter.sources.store import Store
from sharechatter.sources.warehouse import WarehouseLayout, Warehouse
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a non-UTC session time zone with daylight saving time to verify that no result depends on it.
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        generate_edge_case_tables(seed=1), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark,
        f"db_{uuid.uuid4().hex}",
        str(tmp_path / "tables"),
        WarehouseLayout(2, by_day=True),
    )


@pytest.fixture
def journal(spark, tmp_path):
    return Journal(spark, str(tmp_path / "journal"))


@pytest.fixture
def stop_before_saving(monkeypatch):
    """Return a set of table names; adding a name makes that table's next write fail just before it commits."""
    tables_to_fail: set[str] = set()
    original_finish = CommitLog.finish

    def finish_or_fail(commit_log, commit):
        table_name = commit_log.path.rpartition("/")[2]
        if table_name in tables_to_fail:
            tables_to_fail.remove(table_name)
            raise InterruptedError(f"stopped before saving {table_name}")
        original_finish(commit_log, commit)

    monkeypatch.setattr(CommitLog, "finish", finish_or_fail)
    return tables_to_fail


@pytest.fixture
def staged_counts(monkeypatch):
    """Return a function that spies on a module's ``stage`` calls and returns a list collecting their row counts."""

    def spy_on_stage(module):
        counts, original_stage = [], module.stage

        def counting_stage(*args, **metrics):
            staged = original_stage(*args, **metrics)
            counts.append(staged.count)
            return staged

        monkeypatch.setattr(module, "stage", counting_stage)
        return counts

    return spy_on_stage
