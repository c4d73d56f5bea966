"""Spark session setup, scratch tables on shared storage, and concurrent execution of independent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wreckon.sources.folders import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of each column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_PARALLEL_ACTIONS = 8
MAX_LOCAL_ROWS = 20_000

_scratch_roots: dict[str, str] = {}
_scratch_lock = threading.Lock()
_scratch_scope: ContextVar[str] = ContextVar("scratch_scope")


def build_session(
    app_name: str = "wreckon",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library defaults. ``spark-submit`` supplies the master if omitted."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that all executors share for intermediate results.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only local mode, where all tasks
    run on one machine, falls back to the system temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"


def _get_scratch_root(spark: SparkSession) -> str:
    shared_dir = get_shared_dir(spark)
    with _scratch_lock:
        if shared_dir not in _scratch_roots:
            _scratch_roots[shared_dir] = TemporaryFolder(spark, shared_dir).path
    return _scratch_roots[shared_dir]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the ``scratch_scope`` or the application exits."""
    return f"{_scratch_scope.get(None) or _get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scratch tables on exit. DataFrames backed by them must not be used afterwards."""
    with closing(TemporaryFolder(spark, get_shared_dir(spark))) as folder:
        token = _scratch_scope.set(folder.path)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads from it.

    The table survives executor loss and truncates the lineage. Later reads also benefit from column
    pruning, and Spark chooses between broadcast and shuffle joins by actual rather than estimated size.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_small(df: DataFrame) -> DataFrame:
    """Collect a small result into a local relation, falling back to ``materialize`` above ``MAX_LOCAL_ROWS``."""
    head = df.limit(MAX_LOCAL_ROWS + 1).toArrow()
    if head.num_rows > MAX_LOCAL_ROWS:
        return materialize(df)
    return df.sparkSession.createDataFrame(head, df.schema)


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{_get_scratch_root(spark)}/checkpoints")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in Spark's row format, which suits large blobs better than ``materialize`` does."""
    _ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_blocks(spark: SparkSession, blocks: RDD) -> RDD:
    """Checkpoint cached ``blocks`` to shared storage when first computed, and return the RDD to use downstream."""
    _ensure_checkpoint_dir(spark)
    blocks.checkpoint()
    # A union holds no Python reference to the ancestor RDDs, so Spark can clean up their checkpoints.
    return spark.sparkContext.union([blocks])


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_in_parallel(
    spark: SparkSession,
    *actions: Callable[[], Any],
    at_once: int = MAX_PARALLEL_ACTIONS,
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a file scan that has fewer partitions than cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
