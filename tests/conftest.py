"""The Spark session and the data sets that the tests share."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests import awkward_data
from tests.builders import get_physical_plan
from tripworks.session import build_session
from tripworks.sources import scratch


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def session(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "3g",
        # Test jobs are too short to gain from the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A zone with daylight saving exposes any result that depends on the session's zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


@pytest.fixture
def spark(session: SparkSession) -> Iterator[SparkSession]:
    with scratch.cleaned_up(session):
        yield session
        for query in session.streams.active:
            query.stop()


@pytest.fixture
def database(spark: SparkSession) -> str:
    return scratch.create_temp_database(spark)


@pytest.fixture
def write_plans(monkeypatch: pytest.MonkeyPatch) -> dict[str, str]:
    """Record the plan of the rows that each folder or table is given."""
    plans = {}
    for method in (DataFrameWriter.parquet, DataFrameWriter.insertInto):

        def recorded(writer, target, *args, write=method, **options):
            plans[target] = get_physical_plan(writer._df)
            write(writer, target, *args, **options)

        monkeypatch.setattr(DataFrameWriter, method.__name__, recorded)
    return plans


@pytest.fixture(scope="session")
def data_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
