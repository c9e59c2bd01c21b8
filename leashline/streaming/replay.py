"""Backfill a streaming job from stored tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from leashline.sources import storage
from leashline.sources.deliveries import split_into_deliveries
from leashline.sources.tables import Tables
from leashline.sources.workspace import new_temp_path
from leashline.streaming.runtime import StreamJob, read_stream


def replay(
    tables: Tables,
    table_names: Sequence[str],
    job_factory: Callable[..., StreamJob],
    num_batches: int = 3,
) -> DataFrame:
    """Replay full tables through a streaming job in batches, in arrival order, and return its final result.

    `job_factory` takes one stream per table and an output directory. The job stops after each batch
    and resumes from its checkpoint for the next, as it would when run on a schedule.
    """
    spark = tables.spark
    landing_dir = new_temp_path(spark, "inbox")
    pending_paths = {
        name: split_into_deliveries(tables[name], num_batches) for name in table_names
    }
    for name in table_names:
        storage.make_folder(spark, f"{landing_dir}/{name}")
    job = job_factory(
        *(read_stream(spark, landing_dir, name) for name in table_names),
        new_temp_path(spark, "stream"),
    )
    for batch_index in range(num_batches):
        for name, paths in pending_paths.items():
            if paths:
                storage.move(spark, paths.pop(0), f"{landing_dir}/{name}/{batch_index}")
        job.catch_up()
    return job.result()
