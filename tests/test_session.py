"""Output folders follow the input's path and state, and series are dealt out in groups."""

from __future__ import annotations

import os

from coolant.session import job_dir, map_series


def test_changed_tables_get_another_folder(spark, tmp_path):
    data = str(tmp_path / "tables")
    spark.range(3).write.parquet(f"{data}/halls.parquet")
    first = job_dir(spark, data, "models")
    assert first == job_dir(spark, f"{data}/", "models")
    spark.range(5).write.mode("append").parquet(f"{data}/halls.parquet")
    assert job_dir(spark, data, "models") != first


def test_working_directory_does_not_matter(spark, tmp_path, monkeypatch):
    remote = "file:///nowhere/tables"
    first = job_dir(spark, remote, "models")
    monkeypatch.chdir(tmp_path)
    assert job_dir(spark, remote, "models") == first and os.getcwd() == str(tmp_path)


def test_series_of_a_task_move_together(spark):
    series = spark.range(600).selectExpr("id as hall", "0 as step")
    groups = map_series(series, "hall", lambda rows: rows.groupby("step", as_index=False)["hall"].nunique(), "step long, hall long").toPandas()
    assert groups["hall"].sum() == 600
    assert len(groups) <= spark.sparkContext.defaultParallelism
