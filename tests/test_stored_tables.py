"""Stored tables: rows written are counted and found again, and the training table follows its formulas."""

from __future__ import annotations

import numpy as np
import pytest

from coolant.plans import features, specs
from coolant.sources import sinks


def test_written_rows_are_counted(spark, tmp_path):
    path = str(tmp_path / "table")
    table = spark.range(1000).selectExpr("id", "id % 3 as part")
    assert sinks.replace_partitions(table, path, ["part"]) == 1000
    assert sinks.replace_partitions(table.where("part = 1 and id < 100"), path, ["part"], cluster=True) == 33
    assert sinks.read_whole(spark, path, 33).count() == 334 + 33 + 333
    assert sinks.replace_partitions(table.where("id < 0"), path, ["part"]) == 0
    with pytest.raises(RuntimeError, match="701 were written"):
        sinks.read_whole(spark, path, 701)


def test_training_table_formulas(spark, small_dir, tmp_path):
    table = features.training_table_build(spark, small_dir, str(tmp_path / "training")).toPandas()
    halls = spark.read.parquet(f"{small_dir}/halls.parquet").toPandas().set_index("hall_id")
    default = specs.server_spec_catalog(spark, small_dir).where("is_default").first()
    servers = (halls.n_cpu_servers + halls.n_gpu_servers.fillna(0)).reindex(table.hall_id).to_numpy()
    assert len(table) and not table.duplicated(["hall_id", "timestamp"]).any()

    def equal(column, want):
        np.testing.assert_allclose(table[column].to_numpy(float), np.asarray(want, float), rtol=1e-9)

    equal("it_power_kw", servers * (default.mean_idle_w + (default.mean_max_w - default.mean_idle_w) * table.cpu_utilization) / 1000)
    equal("cooling_load_kw", 50 * servers / 500 * 1.005 * 9)
    equal("chiller_power_kw", table.cooling_load_kw / (6 - 0.1 * (table.outdoor_temp_c - 15)).clip(lower=2))
    equal("pue", (table.it_power_kw + table.chiller_power_kw) / table.it_power_kw)
    daily = table.groupby([table.hall_id, table.timestamp.dt.date]).outdoor_temp_c.transform("mean")
    equal("cooling_degree_days", (daily - 18).clip(lower=0))
