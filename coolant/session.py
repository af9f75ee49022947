"""Spark session set-up and shared locations."""

from __future__ import annotations

import hashlib
import os
import threading

from pyspark.sql import SparkSession

_shipping = threading.Lock()

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "coolant",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    On a cluster leave ``master`` unset so the launcher decides; locally pass ``local[N]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and models below it. It must be set by the cluster (or by a
    test); a machine-local default would lose data when executors move.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        # A single-machine session has no shared storage to name; a fresh private folder
        # serves the same purpose for this session only.
        import tempfile
        path = tempfile.mkdtemp(prefix="coolant-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def input_state(spark: SparkSession, data_dir: str) -> str:
    """Names, sizes, file counts and modification times of the tables in a folder, as text."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return ""
    found = []
    for table in fs.listStatus(folder):
        size = fs.getContentSummary(table.getPath())
        found.append(f"{table.getPath().getName()}:{size.getLength()}:{size.getFileCount()}:{table.getModificationTime()}")
    return ",".join(sorted(found))


def job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """The output folder of one job over one input folder in its present state.

    Changed tables get another folder, so saved models and results of former data are never
    mistaken for those of the present data. The input path is used as given.
    """
    state = f"{data_dir.rstrip('/')}|{input_state(spark, data_dir)}"
    return f"{checkpoint_dir(spark).rstrip('/')}/coolant/{hashlib.sha1(state.encode()).hexdigest()[:12]}/{job}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Jobs that run Python functions on executors need the package there. It is zipped into a
    temporary folder of the driver and registered with ``addPyFile``, which sends it to every
    executor, including ones that join later.
    """
    import tempfile
    import zipfile

    sc = spark.sparkContext
    with _shipping:  # jobs may be started side by side
        if getattr(sc, "_coolant_shipped", False):
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        target = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="coolant-package-")), "coolant.zip")
        with zipfile.ZipFile(target, "w") as archive:
            for root, _, names in os.walk(pkg_dir):
                for name in sorted(names):
                    if name.endswith(".py"):
                        full = os.path.join(root, name)
                        archive.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
        sc.addPyFile(target)
        sc._coolant_shipped = True


def map_series(df, key: str, fn, schema, order_cols=(), together: int = 512):
    """Apply ``fn(rows)`` to the rows of up to ``together`` keys at a time, spread over all task slots.

    For CPU-bound work on series (recursive forecasts) on small inputs: adaptive execution would
    coalesce a grouped shuffle of small data into very few tasks, and the planner drops an explicit
    repartition placed before a grouped operator. Here the rows are hash-partitioned by ``key`` into
    one partition per core, sorted within partitions by ``key`` (then ``order_cols``), and streamed, so
    a task holds the rows of ``together`` keys at most. ``fn`` returns a pandas DataFrame matching ``schema``.
    """
    import numpy as np
    import pandas as pd

    from pyspark.sql import functions as F

    n = max(1, df.sparkSession.sparkContext.defaultParallelism)
    # Partitioning on a hash of the key (not the key itself) differs from any partitioning
    # the input already has, so the planner keeps this shuffle and its partition count.
    parted = df.repartition(n, F.xxhash64(F.col(key))).sortWithinPartitions(key, *order_cols)

    def run(batches):
        pending, keys, current = [], 0, None
        for b in batches:
            own = b[key].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]])) if len(b) else []
            for s, e in zip(starts, [*starts[1:], len(b)]):
                if not pending or own[s] != current:
                    if keys == together:
                        yield fn(pd.concat(pending, ignore_index=True))
                        pending, keys = [], 0
                    current, keys = own[s], keys + 1
                pending.append(b.iloc[s:e])
        if pending:
            yield fn(pd.concat(pending, ignore_index=True))

    return parted.mapInPandas(run, schema)
