from collections.abc import Callable, Iterator

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import plant
from tickline.config import Settings
from tickline.session import build_session
from tickline.sources.tables import DATE, NUMERIC, create_small_dataframe


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": 4,
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory, e.g. `table("a int, b int", (1, 2), (3, 4))`."""
    return lambda schema, *rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def settings(tmp_path) -> Settings:
    return Settings(
        raw_dir=str(tmp_path / "raw"), lake_dir=str(tmp_path / "lake"), max_length=4
    )


@pytest.fixture
def spark_conf(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session options for the duration of one test."""
    original_values = {}

    def set_options(options: dict) -> None:
        for key, value in options.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def odd_plant(tmp_path_factory: pytest.TempPathFactory) -> str:
    return plant.write(
        plant.make_edge_case_tables(), tmp_path_factory.mktemp("odd_plant")
    )


@pytest.fixture(scope="session")
def empty_plant(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = {
        name: arrow_table.slice(0, 0)
        for name, arrow_table in plant.make_edge_case_tables().items()
    }
    return plant.write(tables, tmp_path_factory.mktemp("empty_plant"))


@pytest.fixture
def dense_plant(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset of 600 synthetic products with 40 events each."""
    ids = range(600)
    ticks = {
        f"l0_s{station}_d{station}": [product + station for product in ids]
        for station in range(40)
    }
    tables = {
        DATE: pa.table({"id": ids, **ticks}),
        NUMERIC: pa.table({"id": ids, "response": [0] * len(ids)}),
    }
    return plant.write(tables, tmp_path_factory.mktemp("dense_plant"))
