"""Session helpers: building a session, the shared work folder and staged tables.

Multi-pass jobs write their intermediate tables (cleaned ratings, fitted effects,
splits) as Parquet under the cluster's shared checkpoint folder instead of caching
them in executor memory. A written table survives the loss of an executor, cuts
the lineage of long plans and gives the planner exact sizes for join choices.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
# A table of this many short rows takes about 100 MB in each executor.
BROADCAST_ROWS = 1_000_000
# Writer options for tables as long as the ratings. With the usual limit of 1 MB for a
# dictionary, columns of many movies or titles would be written out in full.
COMPACT = {"compression": "zstd", "parquet.dictionary.page.size": str(16 << 20)}


def build_session(app_name: str = "halfstar", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for staged tables, from the session's checkpoint setting.

    On a cluster the setting must name storage every executor can reach. Only a
    local-mode session without the setting gets a fresh temporary folder, which is
    then registered as its checkpoint folder.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="halfstar-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def stage(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write df as Parquet at path, with these writer options, and return the table read back from it."""
    df.write.mode("errorifexists").options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


def lookup(table: DataFrame) -> DataFrame:
    """table, to be broadcast by joins if it has at most BROADCAST_ROWS rows.

    For stored tables of short rows, one for each movie: the many ratings joined with
    them then stay where they are. Larger tables are joined as Spark sees fit.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether path exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def batch_numbers(spark: SparkSession, folder: str) -> list[int]:
    """The numbers K of the entries batch_id=K in folder, in order; none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id="))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at path (a commit marker), replacing any earlier one."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, True).close()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for pandas functions).

    Clusters usually ship it with --py-files; this adds a zip of the package to
    the session once, so jobs that run Python code in tasks work either way.
    """
    import shutil

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="halfstar-pkg-")
    archive = shutil.make_archive(os.path.join(out, "halfstar"), "zip",
                                  root_dir=os.path.dirname(pkg_dir),
                                  base_dir=os.path.basename(pkg_dir))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
