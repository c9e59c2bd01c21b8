"""Model artifact folders, each holding a trained `model`, its `prior` and its `metrics`."""

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from leashline.functions.numeric import round_exact
from leashline.sources.formats import write_json
from leashline.sources.tables import Tables
from leashline.sources.workspace import work_root

_folder_locks = {}


def write_metrics(
    metrics: DataFrame,
    folder: str,
    model_name: str,
    target: str,
    features: Sequence[str],
    places: int,
) -> None:
    """Write training metrics as one JSON record, rounding errors to `places` decimals and percentages to one."""
    metric_cols = [
        (
            round_exact(col(name), 1 if name.endswith("_pct") else places).alias(name)
            if dtype == "double"
            else name
        )
        for name, dtype in metrics.dtypes
    ]
    metadata_cols = [lit(model_name).alias("model"), lit(target).alias("target")]
    write_json(
        metrics.select(
            *metadata_cols, *metric_cols, lit(list(features)).alias("features")
        ),
        f"{folder}/metrics",
    )


@contextmanager
def default_model_folder(tables: Tables, kind: str) -> Iterator[str]:
    """Yield this application's default model folder while holding a per-folder thread lock.

    The folder name includes a fingerprint of the current booking files, so changed bookings get a new model.
    """
    folder = f"{work_root(tables.spark)}/{kind}-model-{tables.fingerprint('bookings')}"
    with _folder_locks.setdefault(folder, threading.Lock()):
        yield folder
