"""Server catalogue jobs: mid-category selection and the default fleet spec."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coolant.sources.tables import read_table

DEFAULT_CATEGORY = "mid"


def category(c="server_category") -> F.Column:
    return F.lower(F.trim(F.col(c)))


def select_server_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mid-category specs with their power and chip columns."""
    s = read_table(spark, data_dir, "server_specs")
    return s.where(category() == DEFAULT_CATEGORY).select(
        "spec_id", "processor", "num_cores", "num_chips", "p_idle_w", "p_max_w")


def build_spec_catalog(specs: DataFrame) -> DataFrame:
    return specs.groupBy(category().alias("server_category")).agg(
        F.count("*").alias("spec_count"), F.avg("p_idle_w").alias("mean_idle_w"),
        F.avg("p_max_w").alias("mean_max_w")).withColumn(
        "is_default", F.coalesce(F.col("server_category") == DEFAULT_CATEGORY, F.lit(False)))


def server_spec_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spec count and mean idle and max watts per category; mid is the default spec."""
    return build_spec_catalog(read_table(spark, data_dir, "server_specs"))


# Reference SQL (DuckDB dialect): the mid-category selection stated independently.
SELECT_SERVER_SPECS_SQL = """
SELECT spec_id, processor, num_cores, num_chips, p_idle_w, p_max_w
FROM server_specs WHERE lower(trim(server_category)) = 'mid'
"""

SERVER_SPEC_CATALOG_SQL = """
SELECT lower(trim(server_category)) AS server_category, count(*) AS spec_count, avg(p_idle_w) AS mean_idle_w,
       avg(p_max_w) AS mean_max_w, coalesce(lower(trim(server_category)) = 'mid', false) AS is_default
FROM server_specs GROUP BY lower(trim(server_category))
"""
