import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("meteoflux-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Tables and checkpoints go below spark.checkpoint.dir; a local test session may lack it.
    shared = session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()
    if not shared:
        shared = tempfile.mkdtemp(prefix="meteoflux-tests-")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(shared)
    yield session


@pytest.fixture
def scratch(spark):
    """A fresh folder below the shared folder for one test."""
    from meteoflux.sources.tables import new_run_dir

    return new_run_dir(spark, "tests")
