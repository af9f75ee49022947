"""Plant-reading jobs: unit normalisation, energy model per reading, checks and validation.

Building-management readings carry metered IT and HVAC power (W or kW), outdoor
temperature and per-zone air flows. Every job here is a projection or a window per hall, so
it scales with the number of readings and halls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coolant.functions import energy as E
from coolant.functions.control import recommendation_columns
from coolant.functions.timecols import col
from coolant.operators.asof import asof_join
from coolant.operators.series import mark_runs
from coolant.plans.alarms import build_alarm_events
from coolant.session import job_dir
from coolant.sources import sinks
from coolant.sources.tables import read_table

ZONES = ("east", "west")
VALIDATION_SAMPLE_EVERY = 35040 // 120
ERROR_LIMIT_PCT = 10.0

# PID controller replayed on zone temperature: gains, setpoint (C) and time step.
PID_KP, PID_KI, PID_KD, PID_SETPOINT_C, PID_DT = 2.0, 0.5, 1.0, 22.0, 1.0


def to_kw(value, unit) -> F.Column:
    """Power in kW from a value and its unit: W is divided by 1000, kW kept; an unknown
    unit guesses W when the magnitude is at least 1000."""
    u = F.upper(F.trim(col(unit)))
    x = col(value)
    return (F.when(u == "W", x / 1000.0).when(u == "KW", x)
            .otherwise(F.when(F.abs(x) >= 1000.0, x / 1000.0).otherwise(x)))


def build_normalized(plant: DataFrame) -> DataFrame:
    """Readings in kW with observed zone load and mean supply temperature."""
    zone_loads = []
    supplies = []
    for z in ZONES:
        flow, sup, ret = F.col(f"{z}_flow"), F.col(f"{z}_supply_temp"), F.col(f"{z}_return_temp")
        counted = flow.isNotNull() & sup.isNotNull() & ret.isNotNull()
        zone_loads.append(F.when(counted, F.greatest(F.lit(0.0), E.airflow_load_kw(flow, sup, ret))))
        supplies.append(sup)
    loads = F.array_compact(F.array(*zone_loads))
    sups = F.array_compact(F.array(*supplies))
    return plant.select(
        "reading_id", "hall_id", "ts",
        F.col("outdoor_temp").alias("outdoor_temp_c"),
        to_kw("it_power", "power_unit").alias("it_kw"),
        to_kw("hvac_power", "power_unit").alias("hvac_kw"),
        "cpu_fraction",
        F.when(F.size(loads) > 0, F.aggregate(loads, F.lit(0.0), lambda a, b: a + b)).alias("zone_load_kw"),
        F.when(F.size(sups) > 0, F.aggregate(sups, F.lit(0.0), lambda a, b: a + b) / F.size(sups)).alias("mean_supply_c"),
    )


def plant_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant readings normalised to kW with a fixed two-zone layout."""
    return build_normalized(read_table(spark, data_dir, "plant_readings"))


def chiller_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """COP, cooling mode and chiller power per reading; cooling load equals IT power."""
    n = plant_normalize(spark, data_dir)
    t, q = F.col("outdoor_temp_c"), F.col("it_kw")
    known = t.isNotNull() & q.isNotNull()
    return n.select("reading_id", "hall_id", "ts",
                    F.when(known, E.cop(t)).alias("cop"),
                    F.when(known, E.chiller_mode(t)).alias("cooling_mode"),
                    E.chiller_kw(q, t).alias("chiller_power_kw"))


def build_energy_balance(normalized: DataFrame) -> DataFrame:
    """Energy model per reading from (outdoor temperature, IT power) where IT power > 0."""
    rows = normalized.where(F.col("outdoor_temp_c").isNotNull() & (F.col("it_kw") > 0))
    cols = E.energy_balance_columns("outdoor_temp_c", "it_kw")
    return rows.select("reading_id", "hall_id", "ts", "outdoor_temp_c", F.col("it_kw").alias("it_power_kw"),
                       *[c.alias(name) for name, c in cols.items()])


def energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelled cooling load, chiller, other and total power and PUE per reading."""
    eb = build_energy_balance(plant_normalize(spark, data_dir))
    return eb.select("reading_id", "outdoor_temp_c", "it_power_kw", "cooling_load_kw", "cooling_mode", "cop",
                     "chiller_power_kw", "cooling_power_kw", "other_power_kw", "total_power_kw", "pue")


def pue(spark: SparkSession, data_dir: str) -> DataFrame:
    """PUE from metered IT and HVAC power, with other power at 5 % of IT."""
    n = plant_normalize(spark, data_dir).where((F.col("it_kw") > 0) & F.col("hvac_kw").isNotNull())
    other = E.other_kw("it_kw")
    total = F.col("it_kw") + F.col("hvac_kw") + other
    return n.select("reading_id", "hall_id", "ts", other.alias("other_kw"), total.alias("total_kw"),
                    E.pue(total, "it_kw").alias("pue"),
                    (E.pue(total, "it_kw") / E.BEST_PUE).alias("efficiency_vs_benchmark"))


def build_recommendation(normalized: DataFrame) -> DataFrame:
    rows = normalized.where(F.col("outdoor_temp_c").isNotNull())
    rec = recommendation_columns("outdoor_temp_c")
    eb = E.energy_balance_columns("outdoor_temp_c", "it_kw")
    return rows.select("reading_id", "hall_id", "ts", *[c.alias(k) for k, c in rec.items()],
                       F.when(F.col("it_kw") > 0, eb["pue"]).alias("expected_pue"))


def cooling_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based mode, setpoint and free-cooling ratio, and the PUE expected there."""
    r = build_recommendation(plant_normalize(spark, data_dir))
    return r.select("reading_id", "cooling_mode", "supply_air_temp_setpoint_c", "free_cooling_ratio", "expected_pue")


def build_inlet_adjusted(normalized: DataFrame) -> DataFrame:
    t_in = F.coalesce(F.col("mean_supply_c"), F.lit(20.0))
    u = F.coalesce(F.col("cpu_fraction"), F.lit(0.5))
    return normalized.withColumns({"t_inlet_c": t_in, "u": u,
                                   "model_it_kw": E.inlet_adjusted_it_kw(u, t_in)})


def inlet_adjusted_it_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """IT power estimated from utilisation and mean server inlet (supply) temperature."""
    n = build_inlet_adjusted(plant_normalize(spark, data_dir))
    return n.select("reading_id", "t_inlet_c", "u", F.col("model_it_kw").alias("it_power_kw"))


def cooling_load_from_airflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat removed per air zone, and the hall's design air mass flow."""
    plant = read_table(spark, data_dir, "plant_readings")
    halls = read_table(spark, data_dir, "halls").select("hall_id", "n_cpu_servers", "n_gpu_servers")
    j = plant.join(halls, "hall_id", "left")
    return j.select("reading_id", "hall_id", "ts",
                    *[E.airflow_load_kw(f"{z}_flow", f"{z}_supply_temp", f"{z}_return_temp").alias(f"{z}_load_kw")
                      for z in ZONES],
                    E.design_flow_kg_s("n_cpu_servers", "n_gpu_servers").alias("design_flow_kg_s"))


# Physical rules a reading must satisfy, by name.
RULES = ["cpu_out_of_range", "negative_flow", "negative_hvac_power", "negative_it_power", "return_below_supply"]


def build_violations(plant: DataFrame) -> DataFrame:
    """Every reading with the sorted names of the physical rules it breaks (one projection)."""
    it_kw, hvac_kw = to_kw("it_power", "power_unit"), to_kw("hvac_power", "power_unit")
    checks = {
        "cpu_out_of_range": (F.col("cpu_fraction") < 0) | (F.col("cpu_fraction") > 1),
        "negative_it_power": it_kw < 0,
        "negative_hvac_power": hvac_kw < 0,
        "negative_flow": (F.col("east_flow") < 0) | (F.col("west_flow") < 0),
        "return_below_supply": ((F.col("east_return_temp") < F.col("east_supply_temp"))
                                | (F.col("west_return_temp") < F.col("west_supply_temp"))),
    }
    fired = F.array_compact(F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in RULES]))
    return plant.select("reading_id", "hall_id", "ts", F.array_sort(fired).alias("violations"))


def validate_readings(plant: DataFrame, policy: str = "flag") -> DataFrame:
    """Apply the physical rules with a policy: ``flag`` keeps all rows, ``drop`` keeps clean
    rows, ``error`` raises if any row breaks a rule."""
    v = build_violations(plant)
    if policy == "flag":
        return v
    if policy == "drop":
        return v.where(F.size("violations") == 0)
    if policy == "error":
        bad = v.where(F.size("violations") > 0).limit(1).count()
        if bad:
            raise ValueError("plant readings break physical rules")
        return v
    raise ValueError(f"unknown policy {policy!r}")


def validate_telemetry(spark: SparkSession, data_dir: str, policy: str = "flag", output_dir: str | None = None) -> DataFrame:
    """Every plant reading with the sorted names of the physical rules it breaks.

    How many readings break each rule is written to ``<output>/rule_counts``, whatever the policy.
    """
    sinks.write_table(violation_counts(spark, data_dir), f"{output_dir or job_dir(spark, data_dir, 'telemetry_rules')}/rule_counts")
    return validate_readings(read_table(spark, data_dir, "plant_readings"), policy)


def violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many readings break each rule."""
    v = build_violations(read_table(spark, data_dir, "plant_readings"))
    return v.select(F.explode("violations").alias("rule")).groupBy("rule").count()


def validation_columns(normalized: DataFrame) -> DataFrame:
    """Every reading with ``comparable`` (observed load > 0, model IT > 0, known temperature)
    and, on comparable rows, the model-versus-observation values, errors and pass flag."""
    n = build_inlet_adjusted(normalized)
    it, t = F.col("model_it_kw"), F.col("outdoor_temp_c")
    obs = F.col("zone_load_kw")
    comparable = F.coalesce(obs.isNotNull() & (obs > 0) & (it > 0) & t.isNotNull(), F.lit(False))
    rows = n.withColumn("comparable", comparable)
    on = F.col("comparable")
    model_chiller = E.chiller_kw(it, t)
    rows = rows.withColumns({
        "observed_load_kw": F.when(on, obs),
        "model_load_kw": F.when(on, it),
        "__model_chiller": F.when(on, model_chiller),
        "model_pue": F.when(on, (it + model_chiller + E.other_kw(it)) / it),
        "observed_pue": F.when(on, (obs + F.col("hvac_kw")) / obs),
    })
    hvac = F.col("hvac_kw")
    rows = rows.withColumns({
        "load_err_pct": F.when(on, F.abs(F.col("model_load_kw") - obs) / obs * 100.0),
        "chiller_err_pct": F.when(on & (hvac > 0), F.abs(F.col("__model_chiller") - hvac) / hvac * 100.0),
        "pue_err_pct": F.when(on & (F.col("observed_pue") > 0),
                              F.abs(F.col("model_pue") - F.col("observed_pue")) / F.col("observed_pue") * 100.0),
    })
    passed = on
    for e in VALIDATION_ERRORS:
        passed = passed & F.coalesce(F.col(e) < ERROR_LIMIT_PCT, F.lit(True))
    return rows.withColumn("passed", passed)


VALIDATION_ERRORS = ["load_err_pct", "chiller_err_pct", "pue_err_pct"]


def build_validation_errors(normalized: DataFrame) -> DataFrame:
    rows = validation_columns(normalized).where(F.col("comparable"))
    return rows.select("reading_id", "hall_id", "observed_load_kw", "model_load_kw", "observed_pue",
                       "model_pue", *VALIDATION_ERRORS, "passed")


def validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model versus observation per reading: load, chiller and PUE errors and a pass flag."""
    return build_validation_errors(plant_normalize(spark, data_dir))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hall: mean errors, pass counts and an overall verdict (all means below 10 %).

    One grouped pass over all readings: halls without a comparable reading still get a row
    (zero counts, failing), without a second scan to list the halls.
    """
    v = validation_columns(build_normalized(read_table(spark, data_dir, "plant_readings")))
    on = F.col("comparable")
    agg = v.groupBy("hall_id").agg(
        F.count_if(on).cast("bigint").alias("rows"),
        F.avg("load_err_pct").alias("mean_load_err"),
        F.avg("chiller_err_pct").alias("mean_chiller_err"),
        F.avg("pue_err_pct").alias("mean_pue_err"),
        F.avg("observed_load_kw").alias("mean_observed_load"),
        F.avg("model_load_kw").alias("mean_model_load"),
        F.count_if(F.col("passed")).cast("bigint").alias("passed_rows"),
        F.count_if(on & F.col("chiller_err_pct").isNull()).cast("bigint").alias("chiller_na_rows"),
    )
    means = ["mean_load_err", "mean_chiller_err", "mean_pue_err"]
    ok = F.lit(True)
    for m in means:
        ok = ok & F.coalesce(F.col(m) < ERROR_LIMIT_PCT, F.lit(False))
    return agg.select("hall_id", "rows", *means, "mean_observed_load", "mean_model_load", "passed_rows",
                      "chiller_na_rows", ok.alias("overall_pass"))


def build_pid(readings: DataFrame, kp=PID_KP, ki=PID_KI, kd=PID_KD, setpoint=PID_SETPOINT_C,
              dt=PID_DT, runs: Sequence[str] = ()) -> DataFrame:
    """Replay a PID controller on each hall's zone temperature, in time order.

    State starts at zero, so the first row's derivative is its full error. It starts anew wherever
    a column of ``runs`` changes; these columns are returned too.
    """
    rows = readings.where(F.col("zone_temp").isNotNull())
    w = Window.partitionBy("hall_id", *runs).orderBy("ts", "reading_id")
    e = F.lit(setpoint) - F.col("zone_temp")
    rows = rows.withColumn("error", e)
    integral = F.sum(F.col("error") * dt).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    deriv = (F.col("error") - F.lag("error", 1, 0.0).over(w)) / dt
    rows = rows.withColumns({"integral": integral, "__d": deriv})
    out = kp * F.col("error") + ki * F.col("integral") + kd * F.col("__d")
    return rows.select("reading_id", "hall_id", "ts", "error", "integral", out.alias("output"), *runs)


def pid_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """PID controller outputs replayed on every hall's measured zone temperature."""
    return build_pid(read_table(spark, data_dir, "plant_readings"))


def build_pid_runs(readings: DataFrame, status: DataFrame) -> DataFrame:
    """How the controller did between scenario changes, if each change resets it.

    One row per run with a reading. A reading at the very time of a change comes after it.
    """
    changes = build_alarm_events(status).where(F.col("level").isin("WARN", "INFO"))
    known = readings.where(F.col("zone_temp").isNotNull())
    runs = mark_runs(known, changes, ["hall_id"], "ts", ["scenario"], tie="log_id")
    return build_pid(runs, runs=["run", "scenario"]).groupBy("hall_id", "run").agg(
        F.min("ts").alias("started_at"), F.coalesce(F.first("scenario"), F.lit("normal")).alias("scenario"),
        F.count("*").alias("readings"), F.avg(F.abs("error")).alias("mean_abs_error"),
        F.max(F.abs("output")).alias("max_abs_output")).drop("run")


def pid_scenario_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """PID runs of every hall between the scenario changes in its status log."""
    return build_pid_runs(read_table(spark, data_dir, "plant_readings"), read_table(spark, data_dir, "status_log"))


def sample_every_n(spark: SparkSession, data_dir: str, n: int = VALIDATION_SAMPLE_EVERY) -> DataFrame:
    """Every n-th plant reading of each hall in time order (the validation sample)."""
    plant = read_table(spark, data_dir, "plant_readings", ["reading_id", "hall_id", "ts"])
    w = Window.partitionBy("hall_id").orderBy("ts", "reading_id")
    pos = F.row_number().over(w).cast("bigint")
    return plant.withColumn("position", pos).where(F.col("position") % n == 0).select(
        "hall_id", "reading_id", "ts", "position")


def free_cooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-cooling efficiency, delivered cooling, fan power and regime per reading.

    Humidity is the site station's latest hourly reading at or before the reading (else
    50 %); the supply setpoint is the hall's, else the site's design value, else 18 C.
    """
    from coolant.plans.weather import build_weather_hourly

    n = plant_normalize(spark, data_dir)
    halls = read_table(spark, data_dir, "halls").select("hall_id", "site_id", F.col("supply_temp_c").alias("__hs"))
    sites = read_table(spark, data_dir, "sites").select("site_id", "station_code",
                                                        F.col("design_supply_temp_c").alias("__ss"))
    j = n.join(halls, "hall_id", "left").join(sites, "site_id", "left")
    weather = build_weather_hourly(spark, data_dir).select(
        F.col("station_code").alias("__st"), F.col("timestamp").alias("__wts"),
        F.col("outdoor_humidity").alias("__h"))
    m = asof_join(j, weather, "station_code", "__st", "ts", "__wts", ["__h"], before_first="null")
    h = F.coalesce(F.col("__h"), F.lit(50.0))
    supply = F.coalesce(F.col("__hs"), F.col("__ss"), F.lit(18.0))
    e = E.free_cooling_efficiency("outdoor_temp_c", h, supply)
    cols = E.free_cooling_columns("it_kw", e)
    return m.select("reading_id", *[c.alias(k) for k, c in cols.items()])


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as an independent
# statement of what the plant jobs return.
PLANT_NORMALIZE_SQL = """
SELECT reading_id, hall_id, ts, outdoor_temp AS outdoor_temp_c,
       CASE WHEN upper(trim(power_unit)) = 'W' THEN it_power / 1000.0
            WHEN upper(trim(power_unit)) = 'KW' THEN it_power
            WHEN abs(it_power) >= 1000 THEN it_power / 1000.0 ELSE it_power END AS it_kw,
       CASE WHEN upper(trim(power_unit)) = 'W' THEN hvac_power / 1000.0
            WHEN upper(trim(power_unit)) = 'KW' THEN hvac_power
            WHEN abs(hvac_power) >= 1000 THEN hvac_power / 1000.0 ELSE hvac_power END AS hvac_kw,
       cpu_fraction,
       CASE WHEN east_ok OR west_ok THEN
            (CASE WHEN east_ok THEN greatest(0.0, east_flow * 1.005 * (east_return_temp - east_supply_temp)) ELSE 0 END)
          + (CASE WHEN west_ok THEN greatest(0.0, west_flow * 1.005 * (west_return_temp - west_supply_temp)) ELSE 0 END)
       END AS zone_load_kw,
       CASE WHEN east_supply_temp IS NULL AND west_supply_temp IS NULL THEN NULL
            ELSE (coalesce(east_supply_temp, 0) + coalesce(west_supply_temp, 0))
                 / ((east_supply_temp IS NOT NULL)::INT + (west_supply_temp IS NOT NULL)::INT) END AS mean_supply_c
FROM (SELECT *,
             east_flow IS NOT NULL AND east_supply_temp IS NOT NULL AND east_return_temp IS NOT NULL AS east_ok,
             west_flow IS NOT NULL AND west_supply_temp IS NOT NULL AND west_return_temp IS NOT NULL AS west_ok
      FROM plant_readings)
"""

CHILLER_POWER_SQL = f"""
WITH pn AS ({PLANT_NORMALIZE_SQL})
SELECT reading_id, hall_id, ts,
       CASE WHEN outdoor_temp_c IS NOT NULL AND it_kw IS NOT NULL
            THEN greatest(2.0, 6.0 - 0.1 * (outdoor_temp_c - 15)) END AS cop,
       CASE WHEN outdoor_temp_c IS NULL OR it_kw IS NULL THEN NULL
            WHEN outdoor_temp_c < 15 THEN 'free_cooling' WHEN outdoor_temp_c <= 22 THEN 'hybrid'
            ELSE 'chiller' END AS cooling_mode,
       CASE WHEN outdoor_temp_c IS NULL OR it_kw IS NULL THEN NULL
            WHEN outdoor_temp_c < 15 THEN 0.0
            WHEN outdoor_temp_c <= 22
            THEN it_kw * ((outdoor_temp_c - 15) / 7.0) / greatest(2.0, 6.0 - 0.1 * (outdoor_temp_c - 15))
            ELSE it_kw / greatest(2.0, 6.0 - 0.1 * (outdoor_temp_c - 15)) END AS chiller_power_kw
FROM pn
"""

ENERGY_BALANCE_SQL = f"""
WITH cp AS ({CHILLER_POWER_SQL}),
     pn AS ({PLANT_NORMALIZE_SQL})
SELECT pn.reading_id, outdoor_temp_c, it_kw AS it_power_kw, it_kw AS cooling_load_kw, cooling_mode, cop,
       chiller_power_kw, chiller_power_kw AS cooling_power_kw, 0.05 * it_kw AS other_power_kw,
       it_kw + chiller_power_kw + 0.05 * it_kw AS total_power_kw,
       (it_kw + chiller_power_kw + 0.05 * it_kw) / it_kw AS pue
FROM pn JOIN cp USING (reading_id)
WHERE outdoor_temp_c IS NOT NULL AND it_kw > 0
"""

PUE_SQL = f"""
WITH pn AS ({PLANT_NORMALIZE_SQL})
SELECT reading_id, hall_id, ts, 0.05 * it_kw AS other_kw, it_kw + hvac_kw + 0.05 * it_kw AS total_kw,
       (it_kw + hvac_kw + 0.05 * it_kw) / it_kw AS pue,
       (it_kw + hvac_kw + 0.05 * it_kw) / it_kw / 1.09 AS efficiency_vs_benchmark
FROM pn WHERE it_kw > 0 AND hvac_kw IS NOT NULL
"""

COOLING_RECOMMENDATION_SQL = f"""
WITH pn AS ({PLANT_NORMALIZE_SQL}), eb AS ({ENERGY_BALANCE_SQL})
SELECT pn.reading_id,
       CASE WHEN pn.outdoor_temp_c < 15 THEN 'free_cooling' WHEN pn.outdoor_temp_c <= 22 THEN 'hybrid'
            ELSE 'chiller' END AS cooling_mode,
       CASE WHEN pn.outdoor_temp_c < 15 THEN 22.0 WHEN pn.outdoor_temp_c <= 22 THEN 20.0 ELSE 18.0 END
           AS supply_air_temp_setpoint_c,
       CASE WHEN pn.outdoor_temp_c < 15 THEN 1.0 WHEN pn.outdoor_temp_c <= 22 THEN 1 - (pn.outdoor_temp_c - 15) / 7.0
            ELSE 0.0 END AS free_cooling_ratio,
       eb.pue AS expected_pue
FROM pn LEFT JOIN eb USING (reading_id)
WHERE pn.outdoor_temp_c IS NOT NULL
"""

PID_REPLAY_SQL = """
WITH r AS (SELECT reading_id, hall_id, ts, 22.0 - zone_temp AS error FROM plant_readings
           WHERE zone_temp IS NOT NULL)
SELECT reading_id, hall_id, ts, error,
       sum(error) OVER w AS integral,
       2.0 * error + 0.5 * sum(error) OVER w + (error - coalesce(lag(error) OVER w, 0.0)) AS output
FROM r WINDOW w AS (PARTITION BY hall_id ORDER BY ts, reading_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SAMPLE_EVERY_N_SQL = """
SELECT hall_id, reading_id, ts, position FROM (
  SELECT hall_id, reading_id, ts, row_number() OVER (PARTITION BY hall_id ORDER BY ts, reading_id) AS position
  FROM plant_readings)
WHERE position % 292 = 0
"""

INLET_ADJUSTED_IT_POWER_SQL = """
SELECT reading_id, t_inlet_c, u, greatest(0.0, 98.268 * (-1 + u + 0.0667 * t_inlet_c)) AS it_power_kw
FROM (SELECT reading_id, coalesce(cpu_fraction, 0.5) AS u,
             CASE WHEN east_supply_temp IS NULL AND west_supply_temp IS NULL THEN 20.0
                  ELSE (coalesce(east_supply_temp, 0) + coalesce(west_supply_temp, 0))
                       / ((east_supply_temp IS NOT NULL)::INT + (west_supply_temp IS NOT NULL)::INT) END AS t_inlet_c
      FROM plant_readings)
"""

VALIDATION_ERRORS_SQL = f"""
WITH pn AS ({PLANT_NORMALIZE_SQL}),
     m AS (SELECT pn.*, ia.it_power AS model_it FROM pn JOIN (
             SELECT reading_id, it_power_kw AS it_power FROM ({INLET_ADJUSTED_IT_POWER_SQL})) ia USING (reading_id)),
     r AS (SELECT *, CASE WHEN outdoor_temp_c < 15 THEN 0.0
                          WHEN outdoor_temp_c <= 22
                          THEN model_it * ((outdoor_temp_c - 15) / 7.0) / greatest(2.0, 6.0 - 0.1 * (outdoor_temp_c - 15))
                          ELSE model_it / greatest(2.0, 6.0 - 0.1 * (outdoor_temp_c - 15)) END AS model_chiller
           FROM m WHERE zone_load_kw > 0 AND model_it > 0 AND outdoor_temp_c IS NOT NULL),
     e AS (SELECT reading_id, hall_id, zone_load_kw AS observed_load_kw, model_it AS model_load_kw,
                  (zone_load_kw + hvac_kw) / zone_load_kw AS observed_pue,
                  (model_it + model_chiller + 0.05 * model_it) / model_it AS model_pue,
                  abs(model_it - zone_load_kw) / zone_load_kw * 100 AS load_err_pct,
                  CASE WHEN hvac_kw > 0 THEN abs(model_chiller - hvac_kw) / hvac_kw * 100 END AS chiller_err_pct
           FROM r)
SELECT reading_id, hall_id, observed_load_kw, model_load_kw, observed_pue, model_pue, load_err_pct, chiller_err_pct,
       CASE WHEN observed_pue > 0 THEN abs(model_pue - observed_pue) / observed_pue * 100 END AS pue_err_pct,
       coalesce(load_err_pct < 10, true) AND coalesce(chiller_err_pct < 10, true)
         AND coalesce(CASE WHEN observed_pue > 0 THEN abs(model_pue - observed_pue) / observed_pue * 100 END < 10, true)
         AS passed
FROM e
"""

VALIDATION_SUMMARY_SQL = f"""
WITH v AS ({VALIDATION_ERRORS_SQL}),
     a AS (SELECT hall_id, count(*) AS rows, avg(load_err_pct) AS mean_load_err, avg(chiller_err_pct) AS mean_chiller_err,
                  avg(pue_err_pct) AS mean_pue_err, avg(observed_load_kw) AS mean_observed_load,
                  avg(model_load_kw) AS mean_model_load, count(*) FILTER (WHERE passed) AS passed_rows,
                  count(*) FILTER (WHERE chiller_err_pct IS NULL) AS chiller_na_rows
           FROM v GROUP BY hall_id)
SELECT h.hall_id, coalesce(rows, 0) AS rows, mean_load_err, mean_chiller_err, mean_pue_err, mean_observed_load,
       mean_model_load, coalesce(passed_rows, 0) AS passed_rows, coalesce(chiller_na_rows, 0) AS chiller_na_rows,
       coalesce(mean_load_err < 10 AND mean_chiller_err < 10 AND mean_pue_err < 10, false) AS overall_pass
FROM (SELECT DISTINCT hall_id FROM plant_readings) h LEFT JOIN a USING (hall_id)
"""

COOLING_LOAD_FROM_AIRFLOW_SQL = """
SELECT p.reading_id, p.hall_id, p.ts,
       east_flow * 1.005 * (east_return_temp - east_supply_temp) AS east_load_kw,
       west_flow * 1.005 * (west_return_temp - west_supply_temp) AS west_load_kw,
       50.0 * (h.n_cpu_servers + coalesce(h.n_gpu_servers, 0)) / 500 AS design_flow_kg_s
FROM plant_readings p LEFT JOIN halls h USING (hall_id)
"""
