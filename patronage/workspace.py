"""Shared scratch space and helpers for checkpointing, caching and running Spark actions concurrently."""

import functools
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
# Checkpoints retain Spark's size estimate, and every join multiplies those estimates. In a loop, the value soon
# grows so large that query planning takes minutes, so estimates exceeding this bit length are discarded.
MAX_ESTIMATE_BITS = 512

_setup_lock = threading.Lock()
_materialized_frames: weakref.WeakSet[DataFrame] = weakref.WeakSet()


@functools.cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="patronage-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or _get_temp_dir().name)
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` once to the shared directory, so that it survives executor loss."""
    if frame not in _materialized_frames:
        get_shared_dir(frame.sparkSession)
        frame = frame.checkpoint()
        if (
            frame._jdf.queryExecution().analyzed().stats().sizeInBytes().bit_length()
            > MAX_ESTIMATE_BITS
        ):
            frame = freeze_plan(frame)
        _materialized_frames.add(frame)
    return frame


def freeze_plan(frame: DataFrame) -> DataFrame:
    """Rebuild ``frame`` from its RDD so every use runs the same tasks. Nothing is persisted; rows stay in the JVM."""
    spark, jdf = frame.sparkSession, frame._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def with_session_conf(frame: DataFrame, key: str, value: str) -> DataFrame:
    """Return ``frame`` in a cloned session with one config value overridden. The caller's session is unchanged."""
    spark = frame.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set(key, value)
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(cloned_session, frame._jdf.queryExecution().analyzed()),
        spark,
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for repeated reads within the ``with`` block, and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
