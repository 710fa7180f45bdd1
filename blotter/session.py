"""Session setup and the shared work folder.

Intermediate tables (the clean extract, the staged and loaded star) are
written as Parquet under the folder named by ``spark.checkpoint.dir``, which on
a cluster is shared storage every executor can reach.  Writing them cuts the
lineage, so a lost executor re-reads finished work instead of recomputing the
whole chain.
"""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "blotter",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``checkpoint_dir`` is only applied when the session names none; for local
    runs without one a fresh temporary folder is taken.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    # Streaming state (distinct cases per day and area, seen cases) grows with
    # the data; RocksDB keeps it off the JVM heap.  Set only where the session
    # names no provider, as a checkpoint stays with the provider that wrote it.
    named = spark.sparkContext.getConf().contains(STATE_STORE_KEY)
    if not named and spark.conf.get(STATE_STORE_KEY, None) in (None, "", DEFAULT_STATE_STORE):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
    if checkpoint_location(spark) is None:
        target = checkpoint_dir
        if target is None and spark.sparkContext.master.startswith("local"):
            target = tempfile.mkdtemp(prefix="blotter-")
        if target is not None:
            spark.sparkContext.setCheckpointDir(target)
    return spark


def checkpoint_location(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one intermediate table of this run."""
    root = checkpoint_location(spark)
    if root is None and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own temporary folder is shared storage.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-"))
        root = checkpoint_location(spark)
    if root is None:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to storage every executor can reach"
        )
    path = f"{root.rstrip('/')}/blotter/{label}-{uuid.uuid4().hex}"
    _MADE.setdefault(_session_key(spark), []).append((threading.get_ident(), path))
    return path


# Work folders made by ``work_path`` in this process, per session, with the
# thread that asked for each.
_MADE: dict[int, list[tuple[int, str]]] = {}


def _session_key(spark: SparkSession) -> int:
    return id(spark._jsparkSession)


def work_mark(spark: SparkSession) -> int:
    """A mark for ``release_work``: how many work folders were made for ``spark`` so far."""
    return len(_MADE.get(_session_key(spark), []))


def release_work(spark: SparkSession, since: int) -> int:
    """Delete the work folders the calling thread made for ``spark`` after mark ``since``.

    Only folders made by ``work_path`` in this process and thread are touched;
    DataFrames read from them must not be used afterwards.  Returns how many
    were removed.
    """
    me = threading.get_ident()
    made = _MADE.get(_session_key(spark), [])
    doomed = [path for who, path in made[since:] if who == me]
    made[since:] = [(who, path) for who, path in made[since:] if who != me]
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    for path in doomed:
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(conf).delete(p, True)
    return len(doomed)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the work folder and read it back.

    The result has no lineage to its inputs and carries exact size statistics
    for adaptive planning.  It is packed densely, as it is read few times.
    """
    spark = df.sparkSession
    path = work_path(spark, label)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
