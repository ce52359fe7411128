"""Session settings and the shared work folder used by stateful jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Paths that are listed without a Spark job, which takes longer for so few.
LISTED_DIRECTLY = 1024
_LISTING = "spark.sql.sources.parallelPartitionDiscovery"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tarmac") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time, so the static partition count only has to be an upper
    bound.  On a cluster leave ``master`` unset and size ``shuffle_partitions``
    to the input (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        # List up to 1024 table folders (one per airport) from the driver
        # instead of launching a listing job for every read of a partitioned table.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1024")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, state and checkpoints.

    It is the folder the session names in ``spark.checkpoint.dir`` (or the
    context's checkpoint directory).  Only a local-mode session without one
    gets a fresh temporary folder; on a cluster an unset folder is an error,
    because machine-local folders are not visible to every executor.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tarmac-work-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared work folder."""
    return os.path.join(shared_work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


@contextmanager
def quick_listing(spark: SparkSession) -> Iterator[None]:
    """List up to ``LISTED_DIRECTLY`` folders or files directly, and more of them in a few tasks
    for each core instead of one task each."""
    settings = {f"{_LISTING}.threshold": LISTED_DIRECTLY,
                f"{_LISTING}.parallelism": 2 * spark.sparkContext.defaultParallelism}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
