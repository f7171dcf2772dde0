import os
import uuid
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from cliptrail.plans.workspace import Workspace
from cliptrail.session import build_session

# Every example launches Spark jobs, so run only a few examples with many values each.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="the folder in TEST_DATA_DIR to query"
    )


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # A non-UTC zone with DST exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--tables", "sf0.01")
    )


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(params=["mounted", "hadoop"])
def uri_of(request, spark, tmp_path):
    """Map a path under `tmp_path` to a local path or a ViewFS URI only this session can resolve."""
    if request.param == "mounted":
        yield str
        return
    mount_table = f"store{uuid.uuid4().hex}"
    config_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark.conf.set(config_key, tmp_path.as_uri())
    yield lambda path: f"viewfs://{mount_table}/data/{path.relative_to(tmp_path)}"
    spark.conf.unset(config_key)


@pytest.fixture(scope="module")
def many_partitions(spark):
    """Disable AQE coalescing so that small shuffles span multiple partitions, like large ones."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
