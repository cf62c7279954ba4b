"""Session settings and the shared working folder.

Jobs that must cut lineage or publish tables write under the folder the
cluster names in ``spark.checkpoint.dir``.  A local session that has none
gets a temporary folder; a cluster without the setting is an error, since its
machines do not share their temporary folders.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

from roastery.sources import files

CHECKPOINT_KEY = "spark.checkpoint.dir"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Stored bytes for each initial partition of a shuffle. Shuffled sales take about
# twice their bytes in Parquet.
BYTES_PER_PARTITION = 4 << 20

# Settings that keep plans adaptive at scale: AQE coalesces small shuffle
# partitions, splits skewed join partitions (the walk-in account holds a large
# share of all sales) and turns joins into broadcasts when a side is measured
# small at run time.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A task sorts the sales it reads to find current versions. In memory they
    # take about ten times their bytes in Parquet.
    "spark.sql.files.maxPartitionBytes": str(16 << 20),
    # Shuffles start with many small partitions, which Spark joins up to the
    # size below, so what a task sorts in memory doesn't grow with the tables.
    # Large tables get more than these, see apply_scale_settings.
    INITIAL_PARTITIONS_KEY: "200",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(16 << 20),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(32 << 20),
    # Catalogue, cities and small rosters are broadcast by their measured bytes.
    "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "roastery",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create a session with the settings the jobs expect, plus ``extra``."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**SCALE_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_scale_settings(spark: SparkSession, tables: Iterable[str] = ()) -> None:
    """Set the adaptive-execution settings on an existing session, for a job that reads the stored ``tables``.

    Shuffles get more initial partitions the larger these tables are, so that
    a partition stays small.  A session that deals them out more finely keeps
    its own number.
    """
    for key, value in SCALE_SETTINGS.items():
        spark.conf.set(key, value)
    own = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_size = sum(files.size(spark, path) for path in tables) // BYTES_PER_PARTITION
    spark.conf.set(INITIAL_PARTITIONS_KEY, max(own, by_size, int(SCALE_SETTINGS[INITIAL_PARTITIONS_KEY])))


def initial_partitions(spark: SparkSession) -> int:
    """The number of partitions that shuffles start with; after ``apply_scale_settings`` it grows with the tables."""
    return int(spark.conf.get(INITIAL_PARTITIONS_KEY, None) or spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only if none is set."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.conf.set(CHECKPOINT_KEY, fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint folder for one run of a job."""
    root = checkpoint_dir(spark)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError(f"{CHECKPOINT_KEY} is not set; jobs that write tables need a shared folder")
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="run-"))
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
