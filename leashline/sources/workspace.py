"""The application's work folder, on the storage that `spark.checkpoint.dir` names.

Intermediate tables are written there rather than cached on executors, so losing an executor loses
nothing. The folder is made by this application and is removed when the application ends.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from leashline.sources import storage

_work_roots: dict[str, str] = {}
_work_roots_lock = threading.Lock()
_stored_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_job_paths: ContextVar[dict[str, SparkSession]] = ContextVar("paths_of_job")


def shared_folder(spark: SparkSession) -> str:
    """Return a directory accessible to all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def work_root(spark: SparkSession) -> str:
    """Return this application's scratch directory, creating it on first use."""
    app_id = spark.sparkContext.applicationId
    with _work_roots_lock:
        if app_id not in _work_roots:
            root = f"{shared_folder(spark)}/leashline-{uuid.uuid4().hex}"
            fs, hadoop_path = storage.resolve_path(spark, root)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _work_roots[app_id] = root
        return _work_roots[app_id]


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{work_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory for `checkpoint()` and MLlib, unless one is already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(new_temp_path(spark, "checkpoints"))


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` and read it back, so it is computed once and the optimizer has accurate size statistics."""
    return _write_and_reload(rows.sparkSession, rows)


def release_materialized(materialized_df: DataFrame) -> None:
    """Delete a table returned by `materialize`. It must not be read afterwards."""
    _delete_path(materialized_df.sparkSession, _stored_paths.pop(materialized_df))


@contextmanager
def temporary_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but read in the `spark` session and deleted on exit, as long-running streams require."""
    materialized_df = _write_and_reload(spark, rows)
    try:
        yield materialized_df
    finally:
        release_materialized(materialized_df)


@contextmanager
def releasing_intermediates() -> Iterator[None]:
    """On exit, delete all tables materialized in the block or decorated job, except those passed to `keep`."""
    sessions_by_path: dict[str, SparkSession] = {}
    token = _job_paths.set(sessions_by_path)
    try:
        yield
    finally:
        _job_paths.reset(token)
        for path, spark in sessions_by_path.items():
            _delete_path(spark, path)


def keep(materialized_df: DataFrame) -> DataFrame:
    """Exclude a materialized table from cleanup by `releasing_intermediates`."""
    _job_paths.get({}).pop(_stored_paths[materialized_df], None)
    return materialized_df


def _write_and_reload(spark: SparkSession, rows: DataFrame) -> DataFrame:
    path = new_temp_path(spark, "table")
    try:
        rows.write.parquet(path)
    except BaseException:
        _delete_path(spark, path)
        raise
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _stored_paths[materialized_df] = path
    _job_paths.get({})[path] = spark
    return materialized_df


def _delete_path(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = storage.resolve_path(spark, path)
    fs.delete(hadoop_path, True)
