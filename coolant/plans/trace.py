"""Workload-trace jobs: re-send removal, server and fleet power, 5-minute slots and grids.

The trace is the largest table. Re-sends are removed with a keyed aggregate (partial
aggregation before the shuffle); a hall's grid is made from its readings, each followed by the
empty slots up to the next, so the trace is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coolant.functions import energy as E
from coolant.functions.timecols import add_seconds, epoch_seconds, floor_ts
from coolant.operators.series import fill_forward_backward as ffill_bfill
from coolant.operators.series import interpolate_linear as interpolate_op
from coolant.session import job_dir
from coolant.sources import sinks
from coolant.sources.tables import TABLE_COLUMNS, read_table

FIVE_MINUTES = 300
MEASURES = ["avg_cpu", "avg_mem", "avg_assigned_mem", "it_power_kw"]
TRACE_VALUES = ["hall_id", "site_id", "ts", "avg_cpu", "avg_mem", "avg_assigned_mem", "it_power_kw"]


def build_trace_once(trace: DataFrame) -> DataFrame:
    """One row per trace_id: the copy that arrived first (earliest ingested_at)."""
    return trace.groupBy("trace_id").agg(
        *[F.min_by(c, "ingested_at").alias(c) for c in TRACE_VALUES],
        F.min("ingested_at").alias("ingested_at"))


def read_trace_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_trace_once(read_table(spark, data_dir, "workload_trace"))


def valid_u(c="avg_cpu") -> F.Column:
    """Utilisation in [0, 1], else NULL (sentinels and percent values are rejected)."""
    x = F.col(c)
    return F.when(x.between(0.0, 1.0), x)


def build_hall_specs(halls: DataFrame, specs: DataFrame) -> DataFrame:
    """Per hall: server counts and per-server idle and max watts, defaults where unknown.

    Spark broadcasts the server catalogue while it is small.
    """
    s = specs.select("spec_id", "p_idle_w", "p_max_w")
    cpu = s.select(F.col("spec_id").alias("__cid"), F.col("p_idle_w").alias("__ci"), F.col("p_max_w").alias("__cm"))
    gpu = s.select(F.col("spec_id").alias("__gid"), F.col("p_idle_w").alias("__gi"), F.col("p_max_w").alias("__gm"))
    h = (halls.select("hall_id", "site_id", "n_cpu_servers", "n_gpu_servers", "cpu_spec_id", "gpu_spec_id",
                      "supply_temp_c")
         .join(cpu, F.col("cpu_spec_id") == F.col("__cid"), "left")
         .join(gpu, F.col("gpu_spec_id") == F.col("__gid"), "left"))
    cpu_ok = F.col("__ci").isNotNull() & F.col("__cm").isNotNull()
    gpu_ok = F.col("__gi").isNotNull() & F.col("__gm").isNotNull()
    return h.select(
        "hall_id", F.col("site_id").alias("hall_site_id"), "n_cpu_servers", "n_gpu_servers", "supply_temp_c",
        F.when(cpu_ok, F.col("__ci")).otherwise(E.DEFAULT_CPU_IDLE_W).alias("cpu_idle_w"),
        F.when(cpu_ok, F.col("__cm")).otherwise(E.DEFAULT_CPU_MAX_W).alias("cpu_max_w"),
        F.when(gpu_ok, F.col("__gi")).otherwise(E.DEFAULT_GPU_IDLE_W).alias("gpu_idle_w"),
        F.when(gpu_ok, F.col("__gm")).otherwise(E.DEFAULT_GPU_MAX_W).alias("gpu_max_w"))


def read_hall_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_hall_specs(read_table(spark, data_dir, "halls"), read_table(spark, data_dir, "server_specs"))


def build_server_power(trace_once: DataFrame, hall_specs: DataFrame) -> DataFrame:
    j = trace_once.withColumn("u", valid_u()).join(hall_specs, "hall_id", "left")
    return j.withColumns({
        "cpu_server_w": E.server_watts("u", "cpu_idle_w", "cpu_max_w"),
        "gpu_server_w": E.server_watts("u", "gpu_idle_w", "gpu_max_w"),
    })


def server_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-server CPU and GPU watts at each reading's utilisation."""
    sp = build_server_power(read_trace_once(spark, data_dir), read_hall_specs(spark, data_dir))
    return sp.select("trace_id", "hall_id", "ts", "u", "cpu_server_w", "gpu_server_w")


def build_fleet_power(trace_once: DataFrame, hall_specs: DataFrame) -> DataFrame:
    sp = build_server_power(trace_once, hall_specs)
    return sp.withColumn("fleet_it_kw", E.fleet_it_kw("cpu_server_w", "n_cpu_servers", "gpu_server_w",
                                                      "n_gpu_servers"))


def fleet_it_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """IT power of each hall's whole fleet at every reading (metered power is not used)."""
    fp = build_fleet_power(read_trace_once(spark, data_dir), read_hall_specs(spark, data_dir))
    return fp.select("trace_id", "hall_id", "site_id", "ts", "u", F.col("fleet_it_kw").alias("it_power_kw"))


def floor_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading's 5-minute slot."""
    t = read_trace_once(spark, data_dir)
    return t.select("trace_id", "hall_id", "ts", floor_ts("ts", FIVE_MINUTES).alias("slot"))


def build_slot_readings(trace_once: DataFrame) -> DataFrame:
    """One reading per hall and 5-minute slot: the earliest, ties to the smaller trace_id."""
    t = trace_once.withColumn("slot", floor_ts("ts", FIVE_MINUTES))
    order = F.struct("ts", "trace_id")
    return t.groupBy("hall_id", "slot").agg(
        *[F.min_by(c, order).alias(c) for c in ["trace_id", *MEASURES]])


def dedupe_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per hall and 5-minute slot, values unchanged."""
    return build_slot_readings(read_trace_once(spark, data_dir)).select(
        "hall_id", "slot", "trace_id", *MEASURES)


def build_hall_grid(trace_once: DataFrame) -> DataFrame:
    """Each hall's readings on a complete 5-minute grid from its first to last slot."""
    slots = build_slot_readings(trace_once).withColumn("avg_cpu", valid_u())
    following = F.lead("slot").over(Window.partitionBy("hall_id").orderBy("slot"))
    # A row stands for its own slot and the empty ones up to the next reading.
    empty = F.coalesce((epoch_seconds(following) - epoch_seconds("slot")) / FIVE_MINUTES - 1, F.lit(0)).cast("int")
    grid = slots.withColumn("__after", empty).withColumn("__after", F.explode(F.sequence(F.lit(0), F.col("__after"))))
    return grid.select("hall_id", add_seconds("slot", F.col("__after") * FIVE_MINUTES).alias("timestamp"),
                       *(F.when(F.col("__after") == 0, F.col(c)).alias(c) for c in MEASURES))


def hall_grid_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete 5-minute grid per hall; missing slots and invalid utilisation are NULL."""
    return build_hall_grid(read_trace_once(spark, data_dir)).select("hall_id", "timestamp", *MEASURES)


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hall grids with gaps of up to three slots filled linearly."""
    g = hall_grid_5min(spark, data_dir)
    return interpolate_op(g, ["hall_id"], ["timestamp"], MEASURES, limit=3)


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hall grids with every gap filled from the previous slot, or the next at the start."""
    g = hall_grid_5min(spark, data_dir)
    return ffill_bfill(g, ["hall_id"], ["timestamp"], MEASURES)


def build_aligned(trace_once: DataFrame) -> DataFrame:
    g = build_hall_grid(trace_once).select("hall_id", "timestamp", *MEASURES)
    return interpolate_op(g, ["hall_id"], ["timestamp"], MEASURES, limit=None)


def align_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hall grids with all interior gaps interpolated and trailing gaps held."""
    return build_aligned(read_trace_once(spark, data_dir))


def hourly_workload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid CPU utilisation by hour of day for every hall."""
    t = read_trace_once(spark, data_dir).withColumn("u", valid_u()).where(F.col("u").isNotNull())
    return t.groupBy("hall_id", F.hour("ts").alias("hour_of_day")).agg(
        F.avg("u").alias("mean_cpu"), F.count("u").alias("readings"))


# Range checks of an ingested reading, by name.
TRACE_CHECKS = ["avg_cpu_out_of_range", "avg_mem_out_of_range", "avg_assigned_mem_out_of_range",
                "negative_it_power"]


def build_trace_checks(trace_once: DataFrame) -> DataFrame:
    checks = {
        "avg_cpu_out_of_range": ~F.col("avg_cpu").between(0.0, 1.0),
        "avg_mem_out_of_range": ~F.col("avg_mem").between(0.0, 1.0),
        "avg_assigned_mem_out_of_range": ~F.col("avg_assigned_mem").between(0.0, 1.0),
        "negative_it_power": F.col("it_power_kw") < 0,
    }
    failed = F.array_compact(F.array(*[F.when(F.coalesce(checks[c], F.lit(False)), F.lit(c))
                                       for c in TRACE_CHECKS]))
    return trace_once.withColumns({"failed_checks": failed, "date": F.to_date("ts")})


TRACE_OUT = ["trace_id", "hall_id", "site_id", "ts", "avg_cpu", "avg_mem", "avg_assigned_mem", "it_power_kw", "date"]


def ingest_trace(spark: SparkSession, trace: DataFrame, table_dir: str) -> DataFrame:
    """Upsert a batch of raw trace rows into the date-partitioned trace table.

    Re-sends keep the earliest arrival, bad rows go to ``<table_dir>/quarantine`` with the
    failed checks, good rows are merged on trace_id into ``<table_dir>/trace``. Returns the
    whole written trace table read back; an error if rows are missing then.
    """
    checked = build_trace_checks(build_trace_once(trace))
    good = checked.where(F.size("failed_checks") == 0).select(*TRACE_OUT, "ingested_at")
    bad = checked.where(F.size("failed_checks") > 0).select(*TRACE_OUT, "ingested_at", "failed_checks")
    stored = sinks.upsert(spark, good, f"{table_dir}/trace", ["trace_id"], ["ingested_at"], ["date"])
    sinks.upsert(spark, bad, f"{table_dir}/quarantine", ["trace_id"], ["ingested_at"], ["date"])
    back = sinks.read_whole(spark, f"{table_dir}/trace", stored.count())
    return back.select(*[F.col(c) for c in TRACE_OUT])


def trace_ingest(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Ingest the workload trace: drop re-sends, quarantine bad rows, upsert the rest."""
    out = table_dir or job_dir(spark, data_dir, "trace_table")
    return ingest_trace(spark, read_table(spark, data_dir, "workload_trace", TABLE_COLUMNS["workload_trace"]), out)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as an independent
# statement of what the trace jobs return.
TRACE_ONCE_SQL = """
SELECT trace_id, arg_min_null(hall_id, ingested_at) AS hall_id, arg_min_null(site_id, ingested_at) AS site_id,
       arg_min_null(ts, ingested_at) AS ts, arg_min_null(avg_cpu, ingested_at) AS avg_cpu
FROM workload_trace GROUP BY trace_id
"""

SERVER_POWER_SQL = f"""
WITH t AS ({TRACE_ONCE_SQL}),
     h AS (SELECT h.hall_id, h.n_cpu_servers, h.n_gpu_servers,
                  CASE WHEN c.p_idle_w IS NOT NULL AND c.p_max_w IS NOT NULL THEN c.p_idle_w ELSE 200 END AS ci,
                  CASE WHEN c.p_idle_w IS NOT NULL AND c.p_max_w IS NOT NULL THEN c.p_max_w ELSE 500 END AS cm,
                  CASE WHEN g.p_idle_w IS NOT NULL AND g.p_max_w IS NOT NULL THEN g.p_idle_w ELSE 300 END AS gi,
                  CASE WHEN g.p_idle_w IS NOT NULL AND g.p_max_w IS NOT NULL THEN g.p_max_w ELSE 1500 END AS gm
           FROM halls h LEFT JOIN server_specs c ON c.spec_id = h.cpu_spec_id
                        LEFT JOIN server_specs g ON g.spec_id = h.gpu_spec_id),
     u AS (SELECT *, CASE WHEN avg_cpu BETWEEN 0 AND 1 THEN avg_cpu END AS u FROM t)
SELECT trace_id, u.hall_id, ts, u, ci + (cm - ci) * u AS cpu_server_w, gi + (gm - gi) * u AS gpu_server_w
FROM u LEFT JOIN h USING (hall_id)
"""

FLEET_IT_POWER_SQL = f"""
WITH t AS ({TRACE_ONCE_SQL}),
     h AS (SELECT h.hall_id, h.n_cpu_servers, coalesce(h.n_gpu_servers, 0) AS n_gpu,
                  CASE WHEN c.p_idle_w IS NOT NULL AND c.p_max_w IS NOT NULL THEN c.p_idle_w ELSE 200 END AS ci,
                  CASE WHEN c.p_idle_w IS NOT NULL AND c.p_max_w IS NOT NULL THEN c.p_max_w ELSE 500 END AS cm,
                  CASE WHEN g.p_idle_w IS NOT NULL AND g.p_max_w IS NOT NULL THEN g.p_idle_w ELSE 300 END AS gi,
                  CASE WHEN g.p_idle_w IS NOT NULL AND g.p_max_w IS NOT NULL THEN g.p_max_w ELSE 1500 END AS gm
           FROM halls h LEFT JOIN server_specs c ON c.spec_id = h.cpu_spec_id
                        LEFT JOIN server_specs g ON g.spec_id = h.gpu_spec_id),
     u AS (SELECT *, CASE WHEN avg_cpu BETWEEN 0 AND 1 THEN avg_cpu END AS u FROM t)
SELECT trace_id, u.hall_id, site_id, ts, u,
       ((ci + (cm - ci) * u) * n_cpu_servers + (gi + (gm - gi) * u) * n_gpu) / 1000.0 AS it_power_kw
FROM u LEFT JOIN h USING (hall_id)
"""

FLOOR_TIMESTAMP_SQL = f"""
WITH t AS ({TRACE_ONCE_SQL})
SELECT trace_id, hall_id, ts,
       to_timestamp(floor(epoch(date_trunc('second', ts)) / 300) * 300)::TIMESTAMP AS slot
FROM t
"""

HOURLY_WORKLOAD_PROFILE_SQL = f"""
WITH t AS ({TRACE_ONCE_SQL})
SELECT hall_id, hour(ts) AS hour_of_day, avg(avg_cpu) AS mean_cpu, count(*) AS readings
FROM t WHERE avg_cpu BETWEEN 0 AND 1 GROUP BY hall_id, hour(ts)
"""

DEDUPE_TIMESTAMPS_SQL = """
WITH t AS (SELECT trace_id, arg_min_null(hall_id, ingested_at) AS hall_id, arg_min_null(ts, ingested_at) AS ts,
                  arg_min_null(avg_cpu, ingested_at) AS avg_cpu, arg_min_null(avg_mem, ingested_at) AS avg_mem,
                  arg_min_null(avg_assigned_mem, ingested_at) AS avg_assigned_mem,
                  arg_min_null(it_power_kw, ingested_at) AS it_power_kw
           FROM workload_trace GROUP BY trace_id),
     s AS (SELECT *, to_timestamp(floor(epoch(date_trunc('second', ts)) / 300) * 300)::TIMESTAMP AS slot FROM t)
SELECT hall_id, slot, trace_id, avg_cpu, avg_mem, avg_assigned_mem, it_power_kw FROM (
  SELECT *, row_number() OVER (PARTITION BY hall_id, slot ORDER BY ts, trace_id) AS r FROM s)
WHERE r = 1
"""

HALL_GRID_5MIN_SQL = f"""
WITH d AS ({DEDUPE_TIMESTAMPS_SQL}),
     g AS (SELECT hall_id, unnest(generate_series(min(slot), max(slot), INTERVAL 5 MINUTE)) AS timestamp
           FROM d GROUP BY hall_id)
SELECT g.hall_id, g.timestamp, CASE WHEN d.avg_cpu BETWEEN 0 AND 1 THEN d.avg_cpu END AS avg_cpu,
       d.avg_mem, d.avg_assigned_mem, d.it_power_kw
FROM g LEFT JOIN d ON d.hall_id = g.hall_id AND d.slot = g.timestamp
"""
