"""Spark runtime helpers: the shared checkpoint directory, durable intermediate results and concurrent actions."""

import atexit
import contextlib
import contextvars
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fieldmark.filesystem import TempDirectory

Result = TypeVar("Result")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_scratch: dict[tuple[str, str], TempDirectory] = {}
_scoped_scratch: contextvars.ContextVar[TempDirectory | None] = contextvars.ContextVar(
    "scratch", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a folder that goes when Python ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="fieldmark-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory, if unset, so iterative MLlib algorithms can truncate their lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table in the checkpoint directory and read it back, so it is computed only once.

    The result survives executor loss, supports column pruning, and lets Spark plan downstream joins using its actual
    size instead of an estimate. It is retained until the enclosing ``scratch_scope`` or the application ends.
    """
    return _write_and_reload(df, _get_scratch_folder(df.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete its intermediate scratch tables and shuffle files."""
    scratch_dir = _get_scratch_folder(spark)
    with scratch_scope(spark), short_lived_shuffles(spark):
        return _write_and_reload(build_fn(), scratch_dir)


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables materialized inside the block when it exits."""
    scratch_dir = TempDirectory(spark, get_checkpoint_dir(spark))
    token = _scoped_scratch.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        scratch_dir.remove()


@contextlib.contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Configure Spark to delete shuffle files when each query ends instead of waiting for garbage collection.

    When a job materializes large steps sequentially, peak shuffle disk usage is that of the largest step, not the sum.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(contextvars.copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _write_and_reload(df: DataFrame, scratch_dir: TempDirectory) -> DataFrame:
    path = f"{scratch_dir.path}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_scratch_folder(spark: SparkSession) -> TempDirectory:
    if scoped_dir := _scoped_scratch.get():
        return scoped_dir
    checkpoint_dir = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_scratch:
        _application_scratch[key] = TempDirectory(spark, checkpoint_dir)
    return _application_scratch[key]
