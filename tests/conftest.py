import os
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import Row

from leashline.demand.model import DemandModel
from leashline.demand.training import train_demand_model
from leashline.pricing.model import SurgeModel
from leashline.pricing.training import train_surge_model
from leashline.session import get_session
from leashline.sources.tables import Tables
from tests.builders import CATALOG, SMALL_MODEL_SETTINGS, write_tables
from tests.odd_data import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared Spark session. Its time zone observes daylight saving time to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = get_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(spark) -> Tables:
    """Two years of marketplace data with about ten thousand bookings."""
    return Tables(spark, str(Path(os.environ["TEST_DATA_DIR"], "sf0.01")))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> Tables:
    return Tables(
        spark, write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Tables:
    return Tables(
        spark, write_tables(tmp_path_factory.mktemp("empty"), service_catalog=CATALOG)
    )


@pytest.fixture(params=["sample", "odd"])
def tables(request) -> Tables:
    return request.getfixturevalue(request.param)


class TrainingRun(NamedTuple):
    """A completed training run on the sample data, with the model reloaded from its output directory."""

    folder: str
    metrics: Row
    model: DemandModel | SurgeModel


@pytest.fixture(scope="session")
def demand_run(sample, tmp_path_factory) -> TrainingRun:
    model_dir = str(tmp_path_factory.mktemp("demand"))
    metrics = train_demand_model(
        sample["bookings"], model_dir, **SMALL_MODEL_SETTINGS
    ).first()
    return TrainingRun(model_dir, metrics, DemandModel.load(sample.spark, model_dir))


@pytest.fixture(scope="session")
def surge_run(sample, tmp_path_factory) -> TrainingRun:
    model_dir = str(tmp_path_factory.mktemp("surge"))
    metrics = train_surge_model(sample["bookings"], model_dir).first()
    return TrainingRun(model_dir, metrics, SurgeModel.load(sample.spark, model_dir))


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
