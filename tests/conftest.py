from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall import scratch
from footfall.operators.blocks import AddressIndex
from footfall.session import build_session
from tests import awkward

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a zone with daylight saving to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in awkward.SCHEMAS}
    )


@pytest.fixture(scope="session")
def index(spark):
    """Build an address index that maps 10.N.x.x to city N, for N from 1 to 4."""
    networks = [(f"10.{city}.0.0/16", city) for city in (1, 2, 3, 4)]
    return AddressIndex(
        spark.createDataFrame(networks, "network string, geoname_id bigint"),
        reused=True,
    )


@pytest.fixture(scope="session")
def locations(spark):
    """Build a location lookup table in which city 3 has a null country and city 4 is missing."""
    return spark.sql(
        "SELECT * FROM VALUES (1L, 'NA'), (2L, 'XB'), (3L, NULL) AS t(geoname_id, country_iso_code)"
    )


@pytest.fixture
def step_plans(monkeypatch):
    """Capture the physical plan of each scratch table written during a test."""

    def record_plan_and_write(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write_table(df, path)

    plans = []
    original_write_table = scratch.write_table
    monkeypatch.setattr(scratch, "write_table", record_plan_and_write)
    return plans


@pytest.fixture(scope="module")
def pool():
    """Provide a thread pool to run small Spark jobs concurrently, since they spend most of their time waiting."""
    executor = ThreadPoolExecutor(max_workers=6)
    yield executor
    executor.shutdown(cancel_futures=True)
