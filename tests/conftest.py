import pytest
from pyspark.sql import SparkSession

from leaselake.session import DEFAULT_SPARK_CONF
from leaselake.sources.lake import Lake
from leaselake.sources.tables import INPUT_SCHEMAS
from tests.awkward_tables import generate_edge_case_tables
from tests.support import get_sample_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=DEFAULT_SPARK_CONF)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -Xms2g -XX:MetaspaceSize=1g",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(INPUT_SCHEMAS, [])
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else get_sample_dir("sf0.001")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
