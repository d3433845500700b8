"""Spark session settings and the shared folder that jobs write into.

Jobs that persist a table (snapshots, fitted models, stream sinks and their
checkpoints) write below one root folder.  On a cluster that root is the shared
folder named by ``spark.checkpoint.dir``; a local session without that setting
gets a fresh private folder, because only there is a machine-local path safe.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

__version__ = "0.2.0"

_LOCAL_ROOTS: dict[str, str] = {}


def build_session(
    master: str = "local[*]",
    app_name: str = "lotwise",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time; skew-join splitting handles hot keys (one state or one model can
    hold a large share of all adverts).  The session time zone is UTC so that
    displayed timestamps match the stored instants, although no job depends on
    it for correctness.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    # The configured folder is stable across applications, so a restarted
    # stream finds its checkpoint; a folder set at run time is used otherwise.
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            value = None
    return value or spark.sparkContext.getCheckpointDir() or None


def output_root(spark: SparkSession) -> str:
    """Root folder for every table and checkpoint the jobs write.

    Uses ``spark.checkpoint.dir`` when the session names one.  Otherwise, and
    only for a local master, a new private folder is made and registered as the
    checkpoint folder too; a cluster session without the setting is refused,
    since a folder on one machine is not visible to the executors.  Outputs of
    different library versions live apart, so a newer version never resumes
    from state an older one wrote.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return f"{configured.rstrip('/')}/lotwise-{__version__}"
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every "
            "executor can reach before running lotwise jobs"
        )
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="lotwise-")
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
        _LOCAL_ROOTS[key] = root
    return f"{_LOCAL_ROOTS[key]}/lotwise-{__version__}"


def dataset_folder(spark: SparkSession, data_dir: str) -> str:
    """Folder for the outputs derived from one input folder.

    Outputs of different inputs never share a path, so jobs over two data sets
    can run side by side and a rerun over the same input replaces its own
    earlier output.
    """
    absolute = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    digest = hashlib.sha1(absolute.encode("utf-8")).hexdigest()[:10]
    name = os.path.basename(absolute.rstrip("/")) or "data"
    return f"{output_root(spark)}/{name}-{digest}"


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path of the output table ``name`` derived from ``data_dir``."""
    return f"{dataset_folder(spark, data_dir)}/tables/{name}"


def checkpoint_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Checkpoint folder of the streaming job ``name`` over ``data_dir``."""
    return f"{dataset_folder(spark, data_dir)}/checkpoints/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
