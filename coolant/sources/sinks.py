"""Writing result tables: partition replacement, keyed upserts and read-back checks.

Writes replace whole partitions (dynamic partition overwrite), so re-running a job for the
same range, or after a stop part-way, leaves exactly one result per key and keeps other
partitions untouched. Inputs that read the target table are checkpointed first, so the
overwrite never reads files it is replacing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coolant.session import checkpoint_dir


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists and holds any data file or partition folder.

    Partition-replacing writes leave no completion marker at the table root, so the folder's
    content is what tells a written table from a new one.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(hadoop_path))


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str],
                       fmt: str = "parquet", cluster: bool = False) -> int:
    """Write ``df``, replacing only the partitions it holds, and return the number of rows written.

    With ``cluster`` the rows are first hash-partitioned by the partition columns over all
    task slots, so each output folder gets one file and folders are written in parallel. Use
    it only for fine-grained partition keys (such as hall and date), where one folder's rows
    fit one task.
    """
    if cluster:
        df = df.repartition(max(1, df.sparkSession.sparkContext.defaultParallelism), *partition_cols)
    written = Observation()
    (df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))
    return written.get["rows"]


def write_table(df: DataFrame, path: str, partition_cols: Sequence[str] = (),
                fmt: str = "parquet") -> None:
    """Write (replace) a whole table."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.save(path)


def read_back(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def read_whole(spark: SparkSession, path: str, rows: int, fmt: str = "parquet") -> DataFrame:
    """Read a table back after a write; it is an error if it has fewer than the ``rows`` written."""
    back = read_back(spark, path, fmt)
    if (found := back.count()) < rows:
        raise RuntimeError(f"{path} has {found} rows after {rows} were written")
    return back


def upsert(spark: SparkSession, new_rows: DataFrame, path: str, key: Sequence[str],
           keep_first_by: Sequence[str], partition_cols: Sequence[str]) -> DataFrame:
    """Merge ``new_rows`` into the table at ``path``: one row per key, the first by order wins.

    Only partitions that receive new rows are read and rewritten. Returns the merged rows
    of those partitions (checkpointed).
    """
    checkpoint_dir(spark)
    merged = new_rows
    if has_data(spark, path):
        old = read_back(spark, path)
        touched = new_rows.select(*partition_cols).distinct()
        old_touched = old.join(touched, list(partition_cols), "left_semi")
        merged = new_rows.unionByName(old_touched.select(*new_rows.columns))
    order = [F.col(c).asc_nulls_last() for c in keep_first_by]
    rank_key = F.struct(*order) if len(order) > 1 else F.col(keep_first_by[0])
    rest = [c for c in merged.columns if c not in key]
    deduped = merged.groupBy(*key).agg(*[F.min_by(c, rank_key).alias(c) for c in rest])
    deduped = deduped.select(*merged.columns).checkpoint(eager=True)
    replace_partitions(deduped, path, partition_cols)
    return deduped


def replace_rows(spark: SparkSession, new_rows: DataFrame, path: str, key: Sequence[str],
                 partition_cols: Sequence[str]) -> None:
    """Put ``new_rows`` in place of the stored rows with the same key.

    Only partitions that hold new rows are read and written again; their other rows stay as they are.
    """
    checkpoint_dir(spark)
    new_rows = new_rows.checkpoint()
    touched = new_rows.select(*partition_cols).distinct()
    others = read_back(spark, path).join(touched, list(partition_cols), "left_semi").join(
        new_rows.select(*key), list(key), "left_anti")
    replace_partitions(new_rows.unionByName(others.select(*new_rows.columns)).checkpoint(), path, partition_cols)


# Quotes are doubled, NULL is an empty field and empty text a quoted one, and blanks and line breaks stay.
CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write (replace) a table as CSV files with a header that give every value back, and read them.

    Text returns character for character and NULL stays apart from empty text.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS, nullValue="", emptyValue='""').csv(path)
    # Spark reads empty fields as the null value, and then every text equal to it as NULL: it must be none that occurs.
    return df.sparkSession.read.schema(df.schema).options(
        **CSV_OPTIONS, nullValue="\0", emptyValue="", multiLine="true").csv(path)
