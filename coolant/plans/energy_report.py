"""Hourly hall energy and the reports built on it: daily KPIs, ESG, modes, peaks, scenarios.

The hourly table is an aggregate of the trace per (hall, hour) followed by an as-of lookup
of the site's weather and one fused projection of the energy chain. Reports are partial
aggregates per site and day; small fixed tables (benchmarks, scenarios, water factors) are
broadcast because their size is fixed by definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coolant.functions import energy as E
from coolant.functions.control import recommendation_columns
from coolant.functions.timecols import add_seconds, floor_ts
from coolant.operators.asof import asof_join
from coolant.plans.trace import build_fleet_power, build_hall_specs, build_trace_once, valid_u
from coolant.plans.weather import build_weather_hourly
from coolant.session import job_dir
from coolant.sources import sinks
from coolant.sources.tables import read_table

HOUR = 3600
# Grid emission factor (kg CO2 per kWh), tariff (KRW per kWh) and days per month.
CO2_KG_PER_KWH = 0.459
COST_KRW_PER_KWH = 120.0
DAYS_PER_MONTH = 30
# Litres of water per IT kWh by cooling mode; an unknown mode uses 1.0.
WATER_L_PER_KWH = {"chiller": 1.8, "hybrid": 0.0, "free_cooling": 0.2}
WATER_UNKNOWN_MODE = 1.0
# Published PUE benchmarks.
PUE_BENCHMARKS = [("best_in_class", 1.09), ("hyperscale_average", 1.10), ("global_average", 1.58),
                  ("green_certified", 1.66), ("domestic_private", 2.03), ("domestic_public", 3.13)]
# What-if scenarios: (name, utilisation multiplier, outdoor override C, chiller capacity ratio).
SCENARIOS = [("normal", 1.0, None, 1.0), ("server_surge", 1.3, None, 1.0),
             ("chiller_failure", 1.0, None, 0.5), ("heat_wave", 1.0, 38.0, 1.0)]

HOURLY_COLUMNS = ["hall_id", "site_id", "hour", "cpu_utilization", "it_power_kw", "outdoor_temp_c",
                  "cooling_load_kw", "chiller_power_kw", "total_power_kw", "return_air_c", "cop", "pue",
                  "cooling_mode"]


def build_hall_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hall: site, station, server specs, design air flow and supply setpoint."""
    halls = read_table(spark, data_dir, "halls")
    specs = read_table(spark, data_dir, "server_specs")
    sites = read_table(spark, data_dir, "sites").select("site_id", "station_code", "design_supply_temp_c")
    hs = build_hall_specs(halls, specs)
    return (hs.join(sites, hs["hall_site_id"] == sites["site_id"], "left").drop("site_id")
            .withColumns({
                "supply_c": F.coalesce("supply_temp_c", "design_supply_temp_c", F.lit(18.0)),
                "flow_kg_s": E.design_flow_kg_s("n_cpu_servers", "n_gpu_servers"),
            }))


def build_hourly_energy(trace_once: DataFrame, context: DataFrame, weather: DataFrame) -> DataFrame:
    """Hall-hour energy table from readings, hall context and clean hourly weather."""
    fp = build_fleet_power(trace_once, context)
    fp = fp.where(F.col("u").isNotNull()).withColumn("hour", floor_ts("ts", HOUR))
    hourly = fp.groupBy("hall_id", "hour").agg(F.avg("u").alias("cpu_utilization"),
                                                F.avg("fleet_it_kw").alias("it_power_kw"))
    ctx = context.select("hall_id", F.col("hall_site_id").alias("site_id"), "station_code", "supply_c", "flow_kg_s")
    hourly = hourly.join(ctx, "hall_id", "left")
    w = weather.select(F.col("station_code").alias("__st"), F.col("timestamp").alias("__wts"),
                       F.col("outdoor_temp_c").alias("outdoor_temp_c"))
    m = asof_join(hourly, w, "station_code", "__st", "hour", "__wts", ["outdoor_temp_c"], before_first="first")
    t, it = F.col("outdoor_temp_c"), F.col("it_power_kw")
    ok = t.isNotNull() & it.isNotNull() & (it != 0)
    chain = E.energy_balance_columns(t, it)
    m = m.withColumns({k: F.when(ok, chain[k]) for k in
                       ["cooling_load_kw", "chiller_power_kw", "total_power_kw", "cop", "pue", "cooling_mode"]})
    m = m.withColumn("return_air_c", E.return_air_c("supply_c", "cooling_load_kw", "flow_kg_s"))
    return m.select(*HOURLY_COLUMNS)


def hourly_energy_for(spark: SparkSession, data_dir: str, first_date=None, last_date=None) -> DataFrame:
    """Hourly hall energy, optionally for readings dated within [first_date, last_date]."""
    trace = read_table(spark, data_dir, "workload_trace")
    weather = build_weather_hourly(spark, data_dir)
    if first_date is not None:
        d = F.to_date("ts")
        trace = trace.where((d >= F.lit(first_date).cast("date")) & (d <= F.lit(last_date).cast("date")))
        weather = weather.where(F.to_date("timestamp") <= F.lit(last_date).cast("date"))
    return build_hourly_energy(build_trace_once(trace), build_hall_context(spark, data_dir), weather)


def hall_hourly_energy(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Hourly energy per hall, written partitioned by date and read back."""
    out = output_dir or job_dir(spark, data_dir, "hall_hourly_energy")
    hourly = hourly_energy_for(spark, data_dir).withColumn("date", F.to_date("hour"))
    sinks.replace_partitions(hourly, out, ["date"])
    return sinks.read_back(spark, out).select(*HOURLY_COLUMNS)


LATE_AFTER_HOURS = 2


def late_data_correction(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Correct the stored hourly energy table for readings that came over two hours after their hour.

    Only hall-hours with a late reading are computed again and replaced; all others stay as they
    were. The first run writes the table from the readings that were in time. Later runs find the
    corrected table and leave it as it is. Returns the corrected hours with the figures from
    readings in time and from all.
    """
    out = output_dir or job_dir(spark, data_dir, "hourly_energy_corrected")
    context, weather = build_hall_context(spark, data_dir), build_weather_hourly(spark, data_dir)
    hour = floor_ts("ts", HOUR)
    late = F.coalesce(F.col("ingested_at") > add_seconds("hour", (1 + LATE_AFTER_HOURS) * HOUR), F.lit(False))
    readings = build_trace_once(read_table(spark, data_dir, "workload_trace")).where(valid_u().isNotNull()).withColumn(
        "hour", hour).withColumn("late", late)

    def energy(some: DataFrame) -> DataFrame:
        return build_hourly_energy(some.drop("hour", "late"), context, weather).withColumn("date", F.to_date("hour"))

    if not sinks.has_data(spark, f"{out}/hourly"):
        sinks.replace_partitions(energy(readings.where("not late")), f"{out}/hourly", ["date"])
    counts = readings.groupBy("hall_id", "hour").agg(
        F.count("*").alias("readings"), F.count_if("late").alias("late_readings")).where("late_readings > 0").checkpoint()
    touched = readings.join(counts.select("hall_id", "hour"), ["hall_id", "hour"], "left_semi")
    after = energy(touched).checkpoint()
    sinks.replace_rows(spark, after, f"{out}/hourly", ["hall_id", "hour"], ["date"])

    def figures(table: DataFrame, when: str) -> DataFrame:
        return table.select("hall_id", "hour", F.col("it_power_kw").alias(f"it_power_{when}_kw"),
                            F.col("total_power_kw").alias(f"total_power_{when}_kw"))

    report = counts.join(figures(energy(touched.where("not late")), "before"), ["hall_id", "hour"], "left").join(
        figures(after, "after"), ["hall_id", "hour"], "left")
    return report.select("hall_id", "hour", "readings", "late_readings", "it_power_before_kw", "it_power_after_kw",
                         "total_power_before_kw", "total_power_after_kw")


def build_daily_kpis(hourly: DataFrame) -> DataFrame:
    mode = F.col("cooling_mode")
    known_modes = F.count(mode)
    return hourly.groupBy("site_id", F.to_date("hour").alias("date")).agg(
        F.count("*").alias("hall_hours"),
        F.avg("pue").alias("mean_pue"), F.avg("cop").alias("mean_cop"),
        F.avg("it_power_kw").alias("mean_it_kw"), F.avg("chiller_power_kw").alias("mean_chiller_kw"),
        F.avg("total_power_kw").alias("mean_total_kw"),
        F.max("return_air_c").alias("max_return_air_c"), F.max("it_power_kw").alias("peak_it_kw"),
        F.try_divide(F.count_if(mode == "free_cooling").cast("double"), known_modes.cast("double"))
        .alias("free_cooling_share"))


def daily_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily site KPIs: mean PUE, COP and power, peaks and the free-cooling share."""
    return build_daily_kpis(hourly_energy_for(spark, data_dir))


def water_factor(mode_col="cooling_mode") -> F.Column:
    m = F.col(mode_col)
    expr = F.when(m.isNull(), F.lit(WATER_UNKNOWN_MODE))
    for k, v in WATER_L_PER_KWH.items():
        expr = expr.when(m == k, F.lit(v))
    return expr.otherwise(F.lit(WATER_UNKNOWN_MODE))


def build_esg(hourly: DataFrame, step_hours: float = 1.0) -> DataFrame:
    agg = hourly.groupBy("site_id", F.to_date("hour").alias("date")).agg(
        F.coalesce(F.sum(F.col("total_power_kw") * step_hours), F.lit(0.0)).alias("energy_kwh"),
        F.coalesce(F.sum(F.col("it_power_kw") * step_hours), F.lit(0.0)).alias("it_kwh"),
        F.coalesce(F.sum(F.col("it_power_kw") * step_hours * water_factor()), F.lit(0.0)).alias("water_l"))
    e = F.col("energy_kwh")
    return agg.select(
        "site_id", "date", "energy_kwh", "it_kwh",
        (e * CO2_KG_PER_KWH / 1000.0).alias("co2_t"), (e * COST_KRW_PER_KWH).alias("cost_krw"),
        (e * DAYS_PER_MONTH).alias("monthly_energy_kwh"), "water_l",
        F.when(F.col("it_kwh") == 0, F.lit(0.0)).otherwise(F.try_divide("water_l", "it_kwh")).alias("wue"))


def esg_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy, carbon, cost and water per site."""
    return build_esg(hourly_energy_for(spark, data_dir))


def esg_report_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the daily energy and carbon report with site names as CSV and Parquet; return what the CSV gives back.

    A new export replaces the former files. It is an error if either copy has lost or gained rows.
    """
    out = output_dir or job_dir(spark, data_dir, "esg_report")
    sites = read_table(spark, data_dir, "sites").select("site_id", "site_name", "country_code")
    report = esg_summary(spark, data_dir).join(sites, "site_id", "left").select(
        "site_id", "site_name", "country_code", "date", "energy_kwh", "co2_t", "cost_krw", "water_l").checkpoint()
    sinks.write_table(report, f"{out}/parquet")
    exported = sinks.export_csv(report, f"{out}/csv")
    rows = [t.count() for t in (report, sinks.read_back(spark, f"{out}/parquet"), exported)]
    if len(set(rows)) > 1:
        raise RuntimeError(f"rows of the report, its Parquet copy and its CSV copy differ: {rows}")
    return exported



def build_mode_distribution(hourly: DataFrame, by=("site_id",)) -> DataFrame:
    counts = hourly.where(F.col("cooling_mode").isNotNull()).groupBy(*by, "cooling_mode").agg(
        F.count("*").alias("hours"))
    totals = counts.groupBy(*by).agg(F.sum("hours").alias("__total"))
    return counts.join(totals, list(by)).select(*by, "cooling_mode", "hours",
                                                (F.col("hours") / F.col("__total")).alias("share"))


def mode_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hall-hours and their share in each cooling mode per site."""
    return build_mode_distribution(hourly_energy_for(spark, data_dir))


def carbon_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean carbon emission rate (kg CO2 per hour) per site and cooling mode."""
    h = hourly_energy_for(spark, data_dir)
    h = h.where(F.col("cooling_mode").isNotNull() & F.col("total_power_kw").isNotNull())
    return h.groupBy("site_id", "cooling_mode").agg(
        (F.avg("total_power_kw") * CO2_KG_PER_KWH).alias("kg_co2_per_hour"))


def pue_band(pue_col) -> F.Column:
    p = F.col(pue_col)
    return F.when(p < 1.4, "efficient").when(p < 1.8, "average").otherwise("inefficient")


def with_each_benchmark(df: DataFrame) -> DataFrame:
    """One row per input row and benchmark: a fixed six-fold expansion inside each task."""
    rows = F.array(*[F.struct(F.lit(n).alias("benchmark"), F.lit(v).alias("benchmark_pue"))
                     for n, v in PUE_BENCHMARKS])
    return df.withColumn("__b", F.explode(rows)).select("*", "__b.benchmark", "__b.benchmark_pue").drop("__b")


def build_benchmark_gap(spark: SparkSession, kpis: DataFrame) -> DataFrame:
    k = kpis.where(F.col("mean_pue").isNotNull()).select("site_id", "date", "mean_pue")
    j = with_each_benchmark(k)
    b, p = F.col("benchmark_pue"), F.col("mean_pue")
    return j.select("site_id", "date", "benchmark", "benchmark_pue", "mean_pue", (p / b).alias("ratio"),
                    ((p - b) / b * 100.0).alias("gap_pct"), pue_band("mean_pue").alias("band"))


def pue_benchmark_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site-day mean PUE against six published benchmarks, with an efficiency band."""
    return build_benchmark_gap(spark, daily_kpi_summary(spark, data_dir))


def build_peak_snapshot(hourly: DataFrame) -> DataFrame:
    h = hourly.where(F.col("it_power_kw").isNotNull()).withColumn("date", F.to_date("hour"))
    order = F.struct(F.col("it_power_kw"), F.timestamp_diff("SECOND", F.col("hour"), F.lit("2200-01-01").cast("timestamp_ntz")),
                     -F.col("hall_id"))
    cols = ["hall_id", "hour", "it_power_kw", "return_air_c", "cooling_mode", "outdoor_temp_c"]
    peak = h.groupBy("site_id", "date").agg(*[F.max_by(c, order).alias(c) for c in cols])
    rec = recommendation_columns("outdoor_temp_c")
    return peak.select("site_id", "date", *cols,
                       (F.col("outdoor_temp_c") < 15).alias("free_cooling_available"),
                       rec["supply_air_temp_setpoint_c"].alias("supply_air_temp_setpoint_c"),
                       rec["free_cooling_ratio"].alias("free_cooling_ratio"))


def peak_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day, the hall-hour with the highest IT power and its conditions."""
    return build_peak_snapshot(hourly_energy_for(spark, data_dir))


def with_each_scenario(df: DataFrame) -> DataFrame:
    """One row per input row and what-if scenario: a fixed four-fold expansion inside each task."""
    rows = F.array(*[F.struct(F.lit(n).alias("scenario"), F.lit(m).cast("double").alias("util_multiplier"),
                              F.lit(t).cast("double").alias("outdoor_override"),
                              F.lit(r).cast("double").alias("chiller_ratio"))
                     for n, m, t, r in SCENARIOS])
    return df.withColumn("__s", F.explode(rows)).select(
        "*", "__s.scenario", "__s.util_multiplier", "__s.outdoor_override", "__s.chiller_ratio").drop("__s")


def build_what_if(spark: SparkSession, hourly: DataFrame, context: DataFrame) -> DataFrame:
    ctx = context.select("hall_id", "n_cpu_servers", "n_gpu_servers", "cpu_idle_w", "cpu_max_w", "gpu_idle_w",
                         "gpu_max_w", "supply_c", "flow_kg_s")
    h = hourly.where(F.col("cpu_utilization").isNotNull()).select(
        "hall_id", "site_id", "hour", "cpu_utilization", F.col("outdoor_temp_c").alias("__t0")).join(ctx, "hall_id", "left")
    j = with_each_scenario(h)
    u = F.least(F.lit(1.0), F.col("cpu_utilization") * F.col("util_multiplier"))
    j = j.withColumn("u", u)
    it = E.fleet_it_kw(E.server_watts("u", "cpu_idle_w", "cpu_max_w"), "n_cpu_servers",
                       E.server_watts("u", "gpu_idle_w", "gpu_max_w"), "n_gpu_servers")
    j = j.withColumns({"it_power_kw": it, "outdoor_temp_c": F.coalesce("outdoor_override", "__t0")})
    j = j.withColumn("cooling_load_kw", F.col("it_power_kw"))
    j = j.withColumn("chiller_power_kw", E.chiller_kw("cooling_load_kw", "outdoor_temp_c") * F.col("chiller_ratio"))
    j = j.withColumn("total_power_kw", F.col("it_power_kw") + F.col("chiller_power_kw") + E.other_kw("it_power_kw"))
    return j.select("hall_id", "site_id", "hour", "scenario", "u", "outdoor_temp_c", "it_power_kw", "cooling_load_kw",
                    "chiller_power_kw", "total_power_kw", E.pue("total_power_kw", "it_power_kw").alias("pue"),
                    E.return_air_c("supply_c", "cooling_load_kw", "flow_kg_s", "chiller_ratio").alias("return_air_c"),
                    (F.col("cooling_load_kw") * (1.0 - F.col("chiller_ratio"))).alias("unmet_load_kw"))


def scenario_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hall-hour replayed under normal, surge, chiller-failure and heat-wave scenarios."""
    return build_what_if(spark, hourly_energy_for(spark, data_dir), build_hall_context(spark, data_dir))


def build_scenario_delta(what_if: DataFrame) -> DataFrame:
    agg = what_if.groupBy("site_id", F.to_date("hour").alias("date"), "scenario").agg(
        F.avg("pue").alias("mean_pue"), F.coalesce(F.sum("total_power_kw"), F.lit(0.0)).alias("energy_kwh"),
        F.avg("it_power_kw").alias("mean_it"))
    agg = agg.withColumns({"cost_krw": F.col("energy_kwh") * COST_KRW_PER_KWH,
                           "co2_t": F.col("energy_kwh") * CO2_KG_PER_KWH / 1000.0})
    normal = agg.where(F.col("scenario") == "normal").select(
        "site_id", "date", *[F.col(c).alias(f"__n_{c}") for c in ["mean_pue", "cost_krw", "co2_t", "mean_it"]])
    crisis = agg.where(F.col("scenario") != "normal")
    j = crisis.join(normal, ["site_id", "date"], "left")
    base_it = F.col("__n_mean_it")
    return j.select("site_id", "date", "scenario",
                    (F.col("mean_pue") - F.col("__n_mean_pue")).alias("delta_mean_pue"),
                    (F.col("cost_krw") - F.col("__n_cost_krw")).alias("delta_cost_krw"),
                    (F.col("co2_t") - F.col("__n_co2_t")).alias("delta_co2_t"),
                    F.when(base_it != 0, (F.col("mean_it") / base_it - 1.0) * 100.0).alias("it_change_pct"))


def scenario_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of mean PUE, cost, carbon and IT power of each crisis scenario against normal."""
    return build_scenario_delta(scenario_what_if(spark, data_dir))


def run_energy_report(spark: SparkSession, data_dir: str, first_date, last_date, output_dir: str) -> DataFrame:
    """Build and write the energy report for readings dated in [first_date, last_date].

    Writes hourly hall energy, daily KPIs, ESG, daily mode distribution, scenario deltas and
    alarms, each partitioned by date. Only the range's partitions are replaced, so a re-run
    or a restart after a stop leaves one result per key and other dates untouched. The
    hourly table is checkpointed once and every report reads it.
    """
    from coolant.plans.alarms import build_alarm_events

    hourly = hourly_energy_for(spark, data_dir, first_date, last_date)
    hourly = hourly.withColumn("date", F.to_date("hour")).checkpoint(eager=True)
    sinks.replace_partitions(hourly, f"{output_dir}/hall_hourly_energy", ["date"])
    kpis = build_daily_kpis(hourly)
    sinks.replace_partitions(kpis, f"{output_dir}/daily_kpi_summary", ["date"])
    sinks.replace_partitions(build_esg(hourly), f"{output_dir}/esg_summary", ["date"])
    daily_modes = build_mode_distribution(hourly, by=("site_id", "date"))
    sinks.replace_partitions(daily_modes, f"{output_dir}/mode_distribution", ["date"])
    context = build_hall_context(spark, data_dir)
    sinks.replace_partitions(build_scenario_delta(build_what_if(spark, hourly, context)),
                             f"{output_dir}/scenario_delta", ["date"])
    status = read_table(spark, data_dir, "status_log")
    d = F.to_date("ts")
    alarms = build_alarm_events(status).where(
        (d >= F.lit(first_date).cast("date")) & (d <= F.lit(last_date).cast("date"))).withColumn("date", d)
    sinks.replace_partitions(alarms, f"{output_dir}/alarm_events", ["date"])
    back = sinks.read_back(spark, f"{output_dir}/daily_kpi_summary")
    rng = (F.col("date") >= F.lit(first_date).cast("date")) & (F.col("date") <= F.lit(last_date).cast("date"))
    return back.where(rng).select("site_id", "date", "hall_hours", "mean_pue", "mean_cop", "mean_it_kw",
                                  "mean_chiller_kw", "mean_total_kw", "max_return_air_c", "peak_it_kw",
                                  "free_cooling_share")


def energy_report_run(spark: SparkSession, data_dir: str, first_date=None, last_date=None,
                      output_dir: str | None = None) -> DataFrame:
    """Energy report for a date range; without a range, for every date in the trace."""
    if first_date is None or last_date is None:
        bounds = read_table(spark, data_dir, "workload_trace", ["ts"]).agg(
            F.min(F.to_date("ts")).alias("lo"), F.max(F.to_date("ts")).alias("hi")).first()
        first_date = first_date or bounds["lo"]
        last_date = last_date or bounds["hi"]
    out = output_dir or job_dir(spark, data_dir, "energy_report")
    return run_energy_report(spark, data_dir, str(first_date), str(last_date), out)


def build_weekly_energy(hourly: DataFrame, step_hours: float = 1.0) -> DataFrame:
    """Per hall and week (starting Monday): hours, energy, IT energy, carbon, cost, mean PUE
    and peak IT power, from hall-hour energy rows."""
    week = F.date_sub(F.to_date("hour"), F.weekday("hour"))
    agg = hourly.groupBy("hall_id", "site_id", week.alias("week_start")).agg(
        F.count("*").alias("hours"),
        F.coalesce(F.sum(F.col("total_power_kw") * step_hours), F.lit(0.0)).alias("energy_kwh"),
        F.coalesce(F.sum(F.col("it_power_kw") * step_hours), F.lit(0.0)).alias("it_kwh"),
        F.avg("pue").alias("mean_pue"), F.max("it_power_kw").alias("peak_it_kw"))
    e = F.col("energy_kwh")
    return agg.select("hall_id", "site_id", "week_start", "hours", "energy_kwh", "it_kwh",
                      (e * CO2_KG_PER_KWH / 1000.0).alias("co2_t"), (e * COST_KRW_PER_KWH).alias("cost_krw"),
                      "mean_pue", "peak_it_kw")


def hall_weekly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly energy, carbon and cost per hall, for capacity and budget planning."""
    return build_weekly_energy(hourly_energy_for(spark, data_dir))
