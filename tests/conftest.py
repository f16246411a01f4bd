import os
from pathlib import Path

import pytest

from airlens.session import build_session
from airlens.sources.folders import Folder
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # A fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        # Tests run thousands of tiny jobs, which do not benefit from the optimising JIT, checksums or _SUCCESS files.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def work(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


def _snapshot_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(f"set TEST_DATA_DIR to the folder that holds {name}")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _snapshot_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _snapshot_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_snapshot(folder)
    return str(folder)
