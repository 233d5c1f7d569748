"""Session helpers: a tuned local/cluster session, UTC time and a shared work area.

Jobs that write tables or cut lineage need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; it is only
filled in here (with a fresh temporary folder) when the session has none, as in
tests on one machine.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Folders named by :func:`run_folder` in this process.
_made: list[str] = []

#: Settings every erfwise session wants: UTC event time, adaptive execution
#: (runtime coalescing, skew-join splitting, size-checked broadcast) and Arrow.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "erfwise",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: months, days and windows are UTC-based."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_keyed_state(spark: SparkSession) -> SparkSession:
    """Choose the state store that streams with state of their own for each key need."""
    name = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(name, RECOMMENDED_CONF[name])
    return spark


def workspace(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints written by jobs.

    Uses the session's checkpoint folder (``spark.checkpoint.dir``).  A local
    session without one gets a temporary folder; on a cluster that would leave
    rows on the disk of whichever machine wrote them, so there the missing
    setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("spark.checkpoint.dir must name a folder that every executor reaches; "
                         f"it is not set and the master is {sc.master}")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="erfwise-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under :func:`workspace` for one job run."""
    path = f"{workspace(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _made.append(path)
    return path


def remove_run_folders(spark: SparkSession) -> None:
    """Delete every folder that :func:`run_folder` named in this process.

    Call it once the results that read those folders have been saved.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    while _made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_made.pop())
        path.getFileSystem(conf).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh run folder and read it back.

    Cuts the lineage with a table every executor reaches, so later steps
    survive the loss of an executor without computing ``df`` again.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
