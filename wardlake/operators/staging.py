"""Staging of intermediate results in the cluster's shared checkpoint directory.

A staged result is an ordinary Parquet table. It survives executor loss, lets downstream steps prune
columns, and gives Spark accurate size statistics for choosing a join strategy.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardlake.sources.files import FileSystem

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_dir: ContextVar[str | None] = ContextVar("staging_scope", default=None)
_application_dirs: dict[str, str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlake-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the checkpoint directory."""
    return (
        output_dir or f"{get_checkpoint_dir(spark)}/wardlake-output-{uuid.uuid4().hex}"
    )


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up with the enclosing `staging_scope`, or else on application exit."""
    return f"{_scope_dir.get() or _get_application_dir(spark)}/{uuid.uuid4().hex}"


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize the DataFrame as Parquet and read it back, truncating its lineage."""
    spark = rows.sparkSession
    path = new_staging_path(spark)
    with dropping_shuffles(spark):
        rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files from executor disks after each write instead of waiting for garbage collection."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP, "false")


def stage_unless_broadcastable(rows: DataFrame) -> DataFrame:
    """Stage the likely small side of a join, unless Spark already estimates it to be broadcastable.

    Spark estimates an aggregate to be as large as its input and only corrects this after shuffling both sides
    of the join. With accurate statistics it plans a broadcast up front if the data fits, and shuffles otherwise.
    """
    return rows if is_broadcastable(rows) else stage(rows)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame's plan-time size estimate is within the session's broadcast threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, which is based on its source file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged within the block on exit, so long-running streams do not accumulate files."""
    checkpoint_dir = get_checkpoint_dir(spark)
    fs = FileSystem(spark, checkpoint_dir)
    token = _scope_dir.set(fs.make_scratch_folder(checkpoint_dir))
    try:
        yield
    finally:
        _scope_dir.reset(token)
        fs.remove_scratch_folders()


def _get_application_dir(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_dirs:
        checkpoint_dir = get_checkpoint_dir(spark)
        _application_dirs[app_id] = FileSystem(
            spark, checkpoint_dir
        ).make_scratch_folder(checkpoint_dir)
    return _application_dirs[app_id]
