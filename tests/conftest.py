import os
import uuid
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase
from hypothesis import settings as hypothesis_settings
from pyspark.sql import SparkSession

from reelstage import settings
from tests import awkward_archive

# Keep max_examples low: each example is a full list of rows and triggers a Spark job.
hypothesis_settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session with task retries and a time zone that observes daylight saving time."""
    shared_dir = tmp_path_factory.mktemp("shared")
    session = (
        SparkSession.builder.master("local[8,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(shared_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(shared_dir / "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Create a session that exercises large-scale code paths on a few dozen rows by disabling
    almost all broadcasts and lowering the threshold for splitting large groups."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(settings.BROADCAST_BYTES_KEY, "0")
    session.conf.set(settings.TASK_ROWS_KEY, "16")
    return session


@pytest.fixture(scope="session")
def archive() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return awkward_archive.write(tmp_path_factory.mktemp("awkward"))
