import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["listings", "reviews", "calendar_days", "listing_updates", "neighbourhoods",
          "neighbourhood_shapes", "sentiment_lexicon"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="nightrate-tests-")
    session = (SparkSession.builder.master("local[*]").appName("nightrate-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="nightrate-test-")
