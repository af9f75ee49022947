"""Reports for planning and checking a fleet: savings, statements, incidents, forecasts and calibration.

They read the hourly energy table, alarms, plant readings or issued weather forecasts, and reduce them
per hall, site or month before anything is joined. Ranges in time are matched by the as-of join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coolant.functions import energy as E
from coolant.functions.control import recommendation_columns
from coolant.functions.timecols import add_seconds, epoch_seconds, floor_ts, is_whole_hour, seconds_between
from coolant.operators.asof import asof_join
from coolant.plans.alarms import RACK_CRITICAL_C, build_alarm_events
from coolant.plans.energy_report import (CO2_KG_PER_KWH, COST_KRW_PER_KWH, HOUR, build_hall_context, build_hourly_energy,
                                         hourly_energy_for)
from coolant.plans.plant import ZONES
from coolant.plans.trace import (build_trace_checks, build_trace_once, fleet_it_power, hourly_workload_profile,
                                 read_hall_specs)
from coolant.plans.weather import build_forecast_grid, build_weather_hourly
from coolant.sources.tables import read_table

HOT_RETURN_C = 27.0
SETPOINTS_C = range(14, 25)


def month_of(ts: str) -> F.Column:
    return F.trunc(F.to_date(ts), "month").alias("month")


def cost_columns(kwh: F.Column) -> tuple[F.Column, F.Column]:
    """Carbon in tonnes and cost in won of an energy in kWh."""
    return kwh * CO2_KG_PER_KWH / 1000.0, kwh * COST_KRW_PER_KWH


def build_savings(hourly: DataFrame) -> DataFrame:
    """Per site and month, what chillers used and what they would have used without outside air."""
    alone = F.col("cooling_load_kw") / F.col("cop")
    found = hourly.where("cop is not null").groupBy("site_id", month_of("hour")).agg(
        F.count("*").alias("hall_hours"), F.sum(alone).alias("mechanical_kwh"), F.sum("chiller_power_kw").alias("chiller_kwh"),
        F.sum(alone - F.col("chiller_power_kw")).alias("saved_kwh"))
    carbon, cost = cost_columns(F.col("saved_kwh"))
    return found.withColumns({"saved_pct": F.try_divide(F.col("saved_kwh"), F.col("mechanical_kwh")) * 100.0,
                              "saved_co2_t": carbon, "saved_cost_krw": cost})


def free_cooling_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chiller energy, carbon and cost saved by outside-air cooling per site and month."""
    return build_savings(hourly_energy_for(spark, data_dir))


def build_measured_air(plant: DataFrame) -> DataFrame:
    """Supply and return air per hall and hour, weighted by the flow of each zone that was measured soundly."""
    zones = F.array(*(F.struct(*(F.col(f"{z}_{c}").alias(c) for c in ("flow", "supply_temp", "return_temp"))) for z in ZONES))
    rows = plant.select("hall_id", floor_ts("ts", HOUR).alias("hour"), F.explode(zones).alias("z")).select("hall_id", "hour", "z.*")
    means = [F.sum(F.col("flow") * F.col(c)) / F.sum("flow") for c in ("supply_temp", "return_temp")]
    return rows.where("flow > 0 and supply_temp is not null and return_temp >= supply_temp").groupBy("hall_id", "hour").agg(
        means[0].alias("measured_supply_c"), F.greatest(*means).alias("measured_return_c"))


def hall_air_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly supply and return air as measured, else the setpoint and the modelled return air."""
    supply = build_hall_context(spark, data_dir).select("hall_id", "supply_c")
    rows = hourly_energy_for(spark, data_dir).join(supply, "hall_id", "left").join(
        build_measured_air(read_table(spark, data_dir, "plant_readings")), ["hall_id", "hour"], "left")
    measured = F.col("measured_supply_c").isNotNull()
    return rows.select("hall_id", "hour", F.when(measured, F.col("measured_supply_c")).otherwise(F.col("supply_c")).alias("supply_air_c"),
                       F.when(measured, F.col("measured_return_c")).otherwise(F.col("return_air_c")).alias("return_air_c"),
                       F.col("return_air_c").alias("modelled_return_air_c"), measured.alias("is_measured"))


def build_incidents(alarms: DataFrame) -> DataFrame:
    """From the first warning to the next return to normal: one row per incident of a hall."""
    changes = alarms.where(F.col("level").isin("WARN", "INFO"))
    before = Window.partitionBy("hall_id").orderBy("ts", "log_id").rowsBetween(Window.unboundedPreceding, -1)
    changes = changes.withColumn("ended", F.coalesce(F.count_if(F.col("level") == "INFO").over(before), F.lit(0)))
    warning = F.when(F.col("level") == "WARN", F.struct("ts", "log_id", "scenario"))
    found = changes.groupBy("hall_id", "ended").agg(
        F.array_sort(F.collect_list(warning)).alias("w"), F.min(F.when(F.col("level") == "INFO", F.col("ts"))).alias("ended_at"))
    return found.where("size(w) > 0").select(F.col("w")[0]["log_id"].alias("incident_id"), "hall_id",
                                             F.col("w")[0]["ts"].alias("started_at"), "ended_at", F.col("w.scenario").alias("scenarios"))


def build_incident_report(alarms: DataFrame, racks: DataFrame, power: DataFrame) -> DataFrame:
    """Incidents with the hot-air alarms, critical racks and peak IT power between their start and end."""
    incidents = build_incidents(alarms)
    facts = alarms.where("level = 'ERROR'").select("hall_id", "ts", F.lit(1).alias("alarm")).unionByName(
        racks.select("hall_id", "ts", F.upper(F.trim("rack_label")).alias("rack"), "inlet_temp_c"), True).unionByName(
        power.select("hall_id", "ts", "it_power_kw"), True)
    lasting = incidents.where("ended_at is null or ended_at > started_at").select(
        F.col("hall_id").alias("__hall"), "started_at", "ended_at", "incident_id")
    found = asof_join(facts, lasting, "hall_id", "__hall", "ts", "started_at", ["incident_id", "ended_at"], before_first="null")
    figures = found.where("incident_id is not null and (ended_at is null or ts < ended_at)").groupBy("incident_id").agg(
        F.count("alarm").alias("hot_air_alarms"),
        F.count_distinct(F.when(F.col("inlet_temp_c") > RACK_CRITICAL_C, F.col("rack"))).alias("critical_racks"),
        F.max("inlet_temp_c").alias("max_inlet_c"), F.max("it_power_kw").alias("peak_it_power_kw"))
    return incidents.join(figures, "incident_id", "left").fillna(0, ["hot_air_alarms", "critical_racks"])


def incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crisis of a hall, with what happened during it."""
    return build_incident_report(build_alarm_events(read_table(spark, data_dir, "status_log")),
                                 read_table(spark, data_dir, "rack_readings"), fleet_it_power(spark, data_dir))


def energy_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly energy, carbon and cost per hall, with hours that lack readings estimated.

    An hour between a hall's first and last that has no row is estimated from the hall's usual
    utilisation at that hour of day and the weather. Hours without any figure stay open.
    """
    hourly = hourly_energy_for(spark, data_dir).select("hall_id", "site_id", "hour", "total_power_kw").checkpoint()
    following = F.lead("hour").over(Window.partitionBy("hall_id").orderBy("hour"))
    gaps = hourly.withColumn("missing", ((epoch_seconds(following) - epoch_seconds("hour")) / HOUR - 1).cast("int"))
    missing = gaps.where("missing > 0").withColumn("nth", F.explode(F.sequence(F.lit(1), F.col("missing")))).select(
        "hall_id", "site_id", add_seconds("hour", F.col("nth") * HOUR).alias("ts"))
    usual = hourly_workload_profile(spark, data_dir).select("hall_id", "hour_of_day", F.col("mean_cpu").alias("avg_cpu"))
    readings = missing.withColumn("hour_of_day", F.hour("ts")).join(usual, ["hall_id", "hour_of_day"], "left")
    estimated = build_hourly_energy(readings, build_hall_context(spark, data_dir), build_weather_hourly(spark, data_dir)).select(
        "hall_id", "hour", F.col("total_power_kw").alias("estimate"))
    hours = missing.select("hall_id", F.col("ts").alias("hour")).join(estimated, ["hall_id", "hour"], "left").unionByName(
        hourly.select("hall_id", "hour", "total_power_kw"), allowMissingColumns=True)
    known, guessed = F.col("total_power_kw").isNotNull(), F.col("estimate").isNotNull()
    found = hours.groupBy("hall_id", month_of("hour")).agg(
        F.count_if(known).alias("measured_hours"), F.count_if(guessed).alias("estimated_hours"),
        F.count_if(~known & ~guessed).alias("open_hours"), F.coalesce(F.sum("total_power_kw"), F.lit(0.0)).alias("measured_kwh"),
        F.coalesce(F.sum("estimate"), F.lit(0.0)).alias("estimated_kwh"))
    total = F.col("measured_kwh") + F.col("estimated_kwh")
    carbon, cost = cost_columns(total)
    return found.withColumns({"total_kwh": total, "co2_t": carbon, "cost_krw": cost})


def weather_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far issued forecasts were off the observed weather, per site and hours ahead."""
    forecasts = read_table(spark, data_dir, "weather_forecasts")
    sites = read_table(spark, data_dir, "sites").select("site_id", "station_code")
    observed = build_weather_hourly(spark, data_dir).select(
        "station_code", "timestamp", F.col("outdoor_temp_c").alias("t"), F.col("outdoor_humidity").alias("h"))
    rows = build_forecast_grid(forecasts).where(is_whole_hour("timestamp")).join(
        forecasts.select("forecast_id", "issued_at"), "forecast_id").where("timestamp >= issued_at").join(
        sites, "site_id").join(observed, ["station_code", "timestamp"])
    lead = F.floor(seconds_between("issued_at", "timestamp") / HOUR).cast("int").alias("lead_hours")
    off = F.col("outdoor_temp_c") - F.col("t")
    return rows.groupBy("site_id", lead).agg(
        F.count("*").alias("matched"), F.avg(F.abs(off)).alias("temp_mae_c"), F.sqrt(F.avg(off * off)).alias("temp_rmse_c"),
        F.avg(F.abs(F.col("outdoor_humidity") - F.col("h"))).alias("humidity_mae"))


def cooling_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, cooling mode, setpoint, chiller power and PUE of every hall for its site's newest weather forecast."""
    forecasts = read_table(spark, data_dir, "weather_forecasts")
    grid = build_forecast_grid(forecasts).select("forecast_id", "site_id", "timestamp", "outdoor_temp_c").checkpoint()
    newest = grid.select("forecast_id", "site_id").distinct().join(forecasts.select("forecast_id", "issued_at"), "forecast_id").groupBy(
        "site_id").agg(F.max_by("forecast_id", F.struct("issued_at", "forecast_id")).alias("forecast_id"))
    hours = grid.where(is_whole_hour("timestamp")).join(newest, ["site_id", "forecast_id"]).select(
        "site_id", F.col("timestamp").alias("hour"), "outdoor_temp_c", F.hour("timestamp").alias("hour_of_day"))
    usual = hourly_workload_profile(spark, data_dir).select("hall_id", "hour_of_day", F.col("mean_cpu").alias("cpu_utilization"))
    rows = read_hall_specs(spark, data_dir).join(hours, F.col("hall_site_id") == F.col("site_id")).join(
        usual, ["hall_id", "hour_of_day"], "left")
    u = F.col("cpu_utilization")
    rows = rows.withColumn("it_power_kw", E.fleet_it_kw(E.server_watts(u, "cpu_idle_w", "cpu_max_w"), "n_cpu_servers",
                                                        E.server_watts(u, "gpu_idle_w", "gpu_max_w"), "n_gpu_servers"))
    advice, balance = recommendation_columns("outdoor_temp_c"), E.energy_balance_columns("outdoor_temp_c", "it_power_kw")
    return rows.select("hall_id", "hour", "outdoor_temp_c", "cpu_utilization", "it_power_kw", *(c.alias(n) for n, c in advice.items()),
                       *(balance[n].alias(n) for n in ("chiller_power_kw", "total_power_kw", "pue")))


def build_power_calibration(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """A line through each hall's metered IT power over utilisation, beside the server catalogue's."""
    rows = readings.where("avg_cpu is not null and it_power_kw is not null").select("hall_id", "avg_cpu", "it_power_kw")
    slope, idle = F.regr_slope("it_power_kw", "avg_cpu"), F.regr_intercept("it_power_kw", "avg_cpu")
    lines = rows.groupBy("hall_id").agg(F.count("*").alias("readings"), idle.alias("fitted_idle_kw"), (idle + slope).alias("fitted_full_kw"))
    listed = [E.fleet_it_kw(f"cpu_{end}_w", "n_cpu_servers", f"gpu_{end}_w", "n_gpu_servers") for end in ("idle", "max")]
    lines = lines.join(specs.select("hall_id", listed[0].alias("catalogue_idle_kw"), listed[1].alias("catalogue_full_kw")), "hall_id", "left")
    u, p = F.col("avg_cpu"), F.col("it_power_kw")

    def error(kind: str) -> F.Column:
        model = F.col(f"{kind}_idle_kw") + (F.col(f"{kind}_full_kw") - F.col(f"{kind}_idle_kw")) * u
        return (F.try_divide(F.sum(F.abs(p - model)), F.sum(p)) * 100.0).alias(f"{kind}_error_pct")

    errors = rows.join(lines, "hall_id").groupBy("hall_id").agg(error("fitted"), error("catalogue"))
    return lines.join(errors, "hall_id").select("hall_id", "readings", "fitted_idle_kw", "fitted_full_kw", "fitted_error_pct",
                                                "catalogue_idle_kw", "catalogue_full_kw", "catalogue_error_pct")


def server_power_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle and full-load power of each hall as metered, and how far the server catalogue is off."""
    sound = build_trace_checks(build_trace_once(read_table(spark, data_dir, "workload_trace"))).where("size(failed_checks) = 0")
    return build_power_calibration(sound, read_hall_specs(spark, data_dir))


def build_setpoint_study(rows: DataFrame) -> DataFrame:
    """Replay hall-hours (hall_id, outdoor_temp_c, humidity, it_power_kw, flow_kg_s) at every supply setpoint."""
    rows = rows.withColumn("setpoint_c", F.explode(F.array(*map(F.lit, SETPOINTS_C))))
    cooling = E.free_cooling_columns("it_power_kw", E.free_cooling_efficiency("outdoor_temp_c", "humidity", "setpoint_c"))
    back = E.return_air_c("setpoint_c", "it_power_kw", "flow_kg_s")
    found = rows.groupBy("hall_id", "setpoint_c").agg(
        F.count("*").alias("hours"), F.sum(cooling["cooling_kw"]).alias("free_cooling_kwh"), F.sum(cooling["fan_kw"]).alias("fan_kwh"),
        F.max(back).alias("max_return_air_c"), F.count_if(back > HOT_RETURN_C).alias("hot_hours"))
    cool = F.max(F.when(F.col("hot_hours") == 0, F.col("setpoint_c"))).over(Window.partitionBy("hall_id"))
    return found.withColumn("recommended", F.coalesce(F.col("setpoint_c") == cool, F.lit(False)))


def supply_setpoint_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outside-air cooling, fan energy and hours of hot return air at supply setpoints from 14 to 24 C."""
    halls = build_hall_context(spark, data_dir).select("hall_id", "station_code", "flow_kg_s")
    hourly = hourly_energy_for(spark, data_dir).where("outdoor_temp_c is not null and it_power_kw is not null").select(
        "hall_id", "hour", "outdoor_temp_c", "it_power_kw").join(halls, "hall_id", "left")
    weather = build_weather_hourly(spark, data_dir).select(F.col("station_code").alias("__st"), F.col("timestamp").alias("__wts"),
                                                           F.col("outdoor_humidity").alias("humidity"))
    rows = asof_join(hourly, weather, "station_code", "__st", "hour", "__wts", ["humidity"], before_first="null")
    return build_setpoint_study(rows.fillna(50.0, ["humidity"]))
