"""Spark session helpers and the shared directory for intermediate results."""

import json
import tempfile
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

_CHECKPOINT_DIR = "spark.checkpoint.dir"
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Clean up unreferenced checkpoints so that they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, which long custom feature lists would otherwise produce.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of every column operation triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A stream reuses a few hundred generated classes in every micro-batch; by default only 100 are cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Transparent huge pages are Linux-only; the first option lets other platforms ignore that flag.
_JVM_THROUGHPUT_OPTIONS = "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages -XX:+UseParallelGC -XX:MetaspaceSize=512m"


def get_session(
    master: str | None = None, config: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. Sizing and storage are left to the cluster configuration."""
    builder = SparkSession.builder.appName("zonecast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(config or {})}).getOrCreate()


def local_session(
    cores: int, memory: str = "4g", config: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a local session tuned for megabyte-scale tables, as Spark's defaults target terabytes."""
    local_config = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": f"{_JVM_THROUGHPUT_OPTIONS} -Xms{memory}",
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.files.openCostInBytes": "256k",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
    return get_session(f"local[{cores}]", {**local_config, **(config or {})})


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="zonecast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent tasks concurrently, so that stragglers do not leave executors idle, and return the results."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as labels or decisions, without needing a Python worker."""
    records = from_json(
        lit(json.dumps(list(rows), default=str)),
        f"array<struct<{schema}>>",
        {"mode": "FAILFAST"},
    )
    return spark.range(0, 1, numPartitions=1).select(inline(records))
