import os
import uuid
from pathlib import Path

import pytest

from lossbook import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session(
        "local[*]",
        settings | {"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample warehouses sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def hadoop_only(spark, tmp_path) -> str:
    """Return a ViewFs URI for `tmp_path` that Hadoop can open but Arrow cannot."""
    mount_table = f"test{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
