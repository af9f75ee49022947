"""Training table and leak-free forecasting features per hall and 5-minute timestamp.

All features of a hall are windows over one partitioning (hall, ordered by time), so the
feature table costs one shuffle of the training table. Every lag and rolling statistic
looks only at strictly earlier rows, so no feature sees its own or a later target.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coolant.functions import energy as E
from coolant.functions.timecols import calendar_columns
from coolant.operators.series import lag_known, last_known_before, past, rolling_known
from coolant.plans.specs import build_spec_catalog
from coolant.plans.trace import MEASURES, build_hall_grid, build_trace_once
from coolant.plans.weather import WEATHER_DEFAULTS, build_resample_5min, build_weather_hourly
from coolant.session import job_dir
from coolant.sources import sinks
from coolant.sources.tables import read_table
from coolant.operators.series import interpolate_linear

KEYS = ["hall_id"]
ORDER = ["timestamp"]
LAGS = [1, 2, 3, 12, 288]
ROLLING = [12, 288]
SEQUENCE_LENGTH = 24
SEQUENCE_FEATURES = ["cpu_utilization", "outdoor_temp_c", "outdoor_humidity"]
# Design return and supply air temperatures of the training table's fixed cooling load.
TRAINING_RETURN_C = 27.0
TRAINING_SUPPLY_C = 18.0

TRAINING_COLUMNS = ["hall_id", "timestamp", "cpu_utilization", "outdoor_temp_c", "outdoor_humidity", "it_power_kw",
                    "cooling_load_kw", "chiller_power_kw", "pue", "cooling_degree_days", "free_cooling_available"]

CALENDAR = ["hour", "minute", "day_of_week", "day_of_month", "month", "is_weekend", "hour_sin", "hour_cos",
            "dow_sin", "dow_cos"]
WEATHER = ["outdoor_temp_c", "outdoor_humidity", "free_cooling_available", "cooling_degree_days", "temp_above_15c",
           "temp_below_15c", "humidity_temp_index"]
LAG_COLUMNS = [f"it_power_kw_lag_{n}" for n in LAGS]
ROLL_COLUMNS = [f"it_power_kw_roll_{s}_{n}" for n in ROLLING for s in ("mean", "std")]
DIFF = ["it_power_diff_1", "it_power_diff_12"]
INTERACTION = ["it_power_x_outdoor_temp", "it_power_x_humidity", "free_cooling_x_it_power"]
RESOURCE = ["cpu_mem_ratio_lag_1", "assigned_mem_gap_lag_1"]
# The recorded feature order of the forecasting models.
FEATURE_COLUMNS = CALENDAR + WEATHER + LAG_COLUMNS + ROLL_COLUMNS + DIFF + INTERACTION + RESOURCE
TARGETS = {"it_load": "it_power_kw", "cooling_demand": "chiller_power_kw"}


def build_training_table(spark: SparkSession, data_dir: str, keep_raw: bool = False) -> DataFrame:
    """The 5-minute training table per hall.

    Utilisation from the aligned grid, weather from the station's 5-minute resample, IT power
    from the default (mid) server spec, a fixed design cooling load, chiller power through
    COP without free-cooling reduction, PUE without other power, and degree days from the
    hall's daily mean temperature. With ``keep_raw`` the un-interpolated grid measures are
    kept as ``raw_*`` columns for the resource features.
    """
    trace_once = build_trace_once(read_table(spark, data_dir, "workload_trace"))
    grid = build_hall_grid(trace_once).select("hall_id", "timestamp", *MEASURES)
    if keep_raw:
        grid = grid.select("*", *[F.col(c).alias(f"raw_{c}") for c in MEASURES])
    aligned = interpolate_linear(grid, KEYS, ORDER, MEASURES, limit=None)
    halls = read_table(spark, data_dir, "halls").select("hall_id", "site_id", "n_cpu_servers", "n_gpu_servers")
    sites = read_table(spark, data_dir, "sites").select("site_id", "station_code")
    default_spec = (build_spec_catalog(read_table(spark, data_dir, "server_specs"))
                    .where(F.col("is_default")).select(F.col("mean_idle_w").alias("__idle"),
                                                       F.col("mean_max_w").alias("__max")))
    # Spark takes these rows to be as few as the landed responses they are made from, and would broadcast them.
    weather = build_resample_5min(build_weather_hourly(spark, data_dir)).select(
        F.col("station_code"), F.col("timestamp"), "outdoor_temp_c", "outdoor_humidity").hint("merge")
    t = (aligned.join(halls, "hall_id", "left").join(sites, "site_id", "left")
         .join(weather, ["station_code", "timestamp"], "left")
         .join(F.broadcast(default_spec), how="left"))
    n = F.col("n_cpu_servers") + F.coalesce(F.col("n_gpu_servers"), F.lit(0))
    u = F.col("avg_cpu")
    it = n * E.server_watts(u, "__idle", "__max") / 1000.0
    load = F.lit(E.DESIGN_FLOW_PER_SERVER) * n * E.AIR_CP * (TRAINING_RETURN_C - TRAINING_SUPPLY_C)
    temp = F.col("outdoor_temp_c")
    chiller = F.try_divide(load, E.cop(temp))
    day = Window.partitionBy("hall_id", F.to_date("timestamp"))
    mean_t = F.avg(temp).over(day)
    t = t.withColumns({"cpu_utilization": u, "it_power_kw": it, "cooling_load_kw": load,
                       "chiller_power_kw": chiller})
    t = t.withColumns({
        "pue": F.try_divide(F.col("it_power_kw") + F.col("chiller_power_kw"), F.col("it_power_kw")),
        "cooling_degree_days": F.when(mean_t.isNotNull(), F.greatest(mean_t - 18.0, F.lit(0.0))),
        "free_cooling_available": temp < E.FREE_COOLING_BELOW_C,
    })
    extra = [f"raw_{c}" for c in MEASURES] if keep_raw else []
    return t.select(*TRAINING_COLUMNS, *extra)


def training_table_build(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Training table written partitioned by hall and date, and read back; an error if rows are missing then."""
    out = output_dir or job_dir(spark, data_dir, "training_table")
    table = build_training_table(spark, data_dir).withColumn("date", F.to_date("timestamp"))
    rows = sinks.replace_partitions(table, out, ["hall_id", "date"], cluster=True)
    back = sinks.read_whole(spark, out, rows)
    return back.select(*TRAINING_COLUMNS)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of every training timestamp."""
    t = build_training_table(spark, data_dir)
    cal = calendar_columns("timestamp")
    return t.select("hall_id", "timestamp", *[cal[c].alias(c) for c in CALENDAR])


def weather_feature_columns() -> dict[str, F.Column]:
    """Serving-time weather features with last-known and default fallbacks."""
    t = F.coalesce(F.col("outdoor_temp_c"), last_known_before(KEYS, ORDER, "outdoor_temp_c"),
                   F.lit(WEATHER_DEFAULTS["outdoor_temp_c"]))
    h = F.coalesce(F.col("outdoor_humidity"), last_known_before(KEYS, ORDER, "outdoor_humidity"),
                   F.lit(WEATHER_DEFAULTS["outdoor_humidity"]))
    return {"outdoor_temp_c": t, "outdoor_humidity": h}


def add_weather_features(df: DataFrame) -> DataFrame:
    df = df.withColumns({f"__w_{k}": v for k, v in weather_feature_columns().items()})
    t, h = F.col("__w_outdoor_temp_c"), F.col("__w_outdoor_humidity")
    return df.withColumns({
        "__fca": t <= E.FREE_COOLING_BELOW_C,
        "__cdd": F.greatest(t - 18.0, F.lit(0.0)),
        "temp_above_15c": F.greatest(t - 15.0, F.lit(0.0)),
        "temp_below_15c": F.greatest(15.0 - t, F.lit(0.0)),
        "humidity_temp_index": t * h,
    })


def weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-cooling flag, instant degree days, temperature hinges and humidity index."""
    t = add_weather_features(build_training_table(spark, data_dir))
    return t.select("hall_id", "timestamp", F.col("__w_outdoor_temp_c").alias("outdoor_temp_c"),
                    F.col("__w_outdoor_humidity").alias("outdoor_humidity"),
                    F.col("__fca").alias("free_cooling_available"), F.col("__cdd").alias("cooling_degree_days"),
                    "temp_above_15c", "temp_below_15c", "humidity_temp_index")


def add_lag_features(df: DataFrame) -> DataFrame:
    return df.withColumns({f"it_power_kw_lag_{n}": lag_known(KEYS, ORDER, "it_power_kw", n) for n in LAGS})


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The n-th latest known earlier IT power for n in 1, 2, 3, 12, 288."""
    t = add_lag_features(build_training_table(spark, data_dir))
    return t.select("hall_id", "timestamp", *LAG_COLUMNS)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of the last 12 and 288 known earlier IT power values."""
    t = rolling_known(build_training_table(spark, data_dir), KEYS, ORDER, "it_power_kw", ROLLING)
    return t.select("hall_id", "timestamp", *ROLL_COLUMNS)


def diff_feature_columns() -> dict[str, F.Column]:
    return {"it_power_diff_1": F.col("it_power_kw_lag_1") - F.col("it_power_kw_lag_2"),
            "it_power_diff_12": F.col("it_power_kw_lag_1") - F.col("it_power_kw_lag_12")}


def diff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences of lagged IT power, one step and eleven steps apart."""
    t = add_lag_features(build_training_table(spark, data_dir)).withColumns(diff_feature_columns())
    return t.select("hall_id", "timestamp", *DIFF)


def add_interaction_features(df: DataFrame) -> DataFrame:
    """Needs the weather features; IT is the last known earlier value, else 0."""
    it = last_known_before(KEYS, ORDER, "it_power_kw", 0.0)
    df = df.withColumn("__last_it", it)
    return df.withColumns({
        "it_power_x_outdoor_temp": F.col("__last_it") * F.col("__w_outdoor_temp_c"),
        "it_power_x_humidity": F.col("__last_it") * F.col("__w_outdoor_humidity"),
        "free_cooling_x_it_power": F.when(F.col("__fca"), F.col("__last_it")).otherwise(F.lit(0.0)),
    })


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last known IT power times temperature, humidity and the free-cooling flag."""
    t = add_interaction_features(add_weather_features(build_training_table(spark, data_dir)))
    return t.select("hall_id", "timestamp", *INTERACTION)


def add_resource_features(df: DataFrame, prefix: str = "") -> DataFrame:
    """CPU-to-memory ratio and assigned-memory gap of the latest known earlier readings."""
    cpu = lag_known(KEYS, ORDER, f"{prefix}avg_cpu", 1)
    mem = lag_known(KEYS, ORDER, f"{prefix}avg_mem", 1)
    assigned = lag_known(KEYS, ORDER, f"{prefix}avg_assigned_mem", 1)
    df = df.withColumns({"__cpu1": cpu, "__mem1": mem, "__asg1": assigned})
    return df.withColumns({
        "cpu_mem_ratio_lag_1": F.col("__cpu1") / F.greatest(F.col("__mem1"), F.lit(1e-6)),
        "assigned_mem_gap_lag_1": F.col("__asg1") - F.col("__mem1"),
    })


def resource_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged CPU-to-memory ratio and assigned-memory gap per hall over the raw 5-minute grid."""
    grid = build_hall_grid(build_trace_once(read_table(spark, data_dir, "workload_trace")))
    return add_resource_features(grid).select("hall_id", "timestamp", *RESOURCE)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with targets and every forecasting feature in the recorded order."""
    t = build_training_table(spark, data_dir, keep_raw=True)
    cal = calendar_columns("timestamp")
    t = t.withColumns({c: cal[c] for c in CALENDAR})
    t = add_weather_features(t)
    t = add_lag_features(t)
    t = rolling_known(t, KEYS, ORDER, "it_power_kw", ROLLING)
    t = t.withColumns(diff_feature_columns())
    t = add_interaction_features(t)
    t = add_resource_features(t, prefix="raw_")
    return t.select(
        "hall_id", "timestamp", "it_power_kw", "chiller_power_kw", *CALENDAR,
        F.col("__w_outdoor_temp_c").alias("outdoor_temp_c"), F.col("__w_outdoor_humidity").alias("outdoor_humidity"),
        F.col("__fca").alias("free_cooling_available"), F.col("__cdd").alias("cooling_degree_days"),
        "temp_above_15c", "temp_below_15c", "humidity_temp_index", *LAG_COLUMNS, *ROLL_COLUMNS, *DIFF,
        *INTERACTION, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in RESOURCE])


def write_feature_table(spark: SparkSession, features: DataFrame, output_dir: str) -> DataFrame:
    """Write the feature table and its feature order; return the table read back."""
    sinks.write_table(features.withColumn("date", F.to_date("timestamp")), f"{output_dir}/table", ["date"])
    order = spark.createDataFrame([(json.dumps(FEATURE_COLUMNS),)], "feature_order string")
    sinks.write_table(order.coalesce(1), f"{output_dir}/feature_order", fmt="json")
    return sinks.read_back(spark, f"{output_dir}/table").drop("date")


def read_feature_order(spark: SparkSession, output_dir: str) -> list[str]:
    row = spark.read.json(f"{output_dir}/feature_order").first()
    return json.loads(row["feature_order"])


def forecast_feature_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The full feature table, written with its feature order and read back."""
    out = output_dir or job_dir(spark, data_dir, "feature_table")
    back = write_feature_table(spark, build_feature_table(spark, data_dir), out)
    return back.select("hall_id", "timestamp", "it_power_kw", "chiller_power_kw", *FEATURE_COLUMNS)


NAMED_FEATURES = ["chiller_power_kw_lag_1", "chiller_power_kw_lag_288", "outdoor_temp_c_lag_12",
                  "outdoor_temp_c_roll_mean_288", "cpu_utilization_roll_mean_12", "cpu_utilization_roll_std_12",
                  "outdoor_humidity_roll_std_288", "pue_lag_3"]
_FEATURE_NAME = re.compile(r"(.+)_(lag|roll_mean|roll_std)_([1-9][0-9]*)")


def add_named_features(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add lag and rolling features by name: ``<column>_lag_n``, ``_roll_mean_n`` or ``_roll_std_n``, n from 1.

    Only known values of the hall's earlier rows count. A feature of a column that the table lacks is
    0.0; any other name is an error. All features share the table's partitioning by hall.
    """
    lags, rolling = {}, {}
    for name in dict.fromkeys(names):
        parts = _FEATURE_NAME.fullmatch(name)
        if not parts:
            raise ValueError(f"not a feature name: {name}")
        column, kind, n = parts[1], parts[2], int(parts[3])
        if column not in table.columns:
            lags[name] = F.lit(0.0)
        elif kind == "lag":
            lags[name] = lag_known(KEYS, ORDER, column, n).cast("double")
        else:
            rolling.setdefault(column, set()).add(n)
    found = table.withColumns({f"__named_{name}": value for name, value in lags.items()})
    for column, sizes in rolling.items():
        found = rolling_known(found, KEYS, ORDER, column, sorted(sizes), prefix=f"__named_{column}")
    return found.select(*table.columns, *(F.col(f"__named_{name}").alias(name) for name in dict.fromkeys(names)))


def features_by_name(spark: SparkSession, data_dir: str, names: Sequence[str] = NAMED_FEATURES) -> DataFrame:
    """Lag and rolling features of any training-table column, one column per requested name."""
    return add_named_features(build_training_table(spark, data_dir), names).select("hall_id", "timestamp", *names)


def build_sequence_windows(training: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Windows of the previous ``length`` rows' features with the row's IT power as target."""
    w = Window.partitionBy(*KEYS).orderBy(*ORDER)
    step = F.array(*[F.col(c).cast("float") for c in SEQUENCE_FEATURES])
    t = training.withColumns({
        "__pos": F.row_number().over(w),
        "window": F.collect_list(step).over(w.rowsBetween(-length, -1)),
    })
    return t.where(F.col("__pos") > length).select("hall_id", "timestamp", "window",
                                                     F.col("it_power_kw").alias("target"))


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 24-row feature windows with the next row's IT power as target."""
    return build_sequence_windows(build_training_table(spark, data_dir))


def prediction_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-margin bounds (10 % IT, 12 % cooling) around stand-in predictions."""
    from coolant.functions.control import COOLING_MARGIN, IT_LOAD_MARGIN, prediction_bounds as bounds

    t = build_training_table(spark, data_dir)
    it_lo, it_hi = bounds("it_power_kw", IT_LOAD_MARGIN)
    c_lo, c_hi = bounds("chiller_power_kw", COOLING_MARGIN)
    return t.select("hall_id", "timestamp", it_lo.alias("lower_bound_it_load_kw"),
                    it_hi.alias("upper_bound_it_load_kw"), c_lo.alias("lower_bound_cooling_load_kw"),
                    c_hi.alias("upper_bound_cooling_load_kw"))


def quantile_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair two bound predictions (lags 1 and 12) into an uncrossed interval."""
    t = add_lag_features(build_training_table(spark, data_dir))
    a, b = F.col("it_power_kw_lag_1"), F.col("it_power_kw_lag_12")
    return t.where(a.isNotNull() & b.isNotNull()).select(
        "hall_id", "timestamp", F.least(a, b).alias("lower"), F.greatest(a, b).alias("upper"), (a > b).alias("crossed"))


RESIDUAL_ALPHA = 0.1


def build_residual_interval(training: DataFrame, alpha: float = RESIDUAL_ALPHA) -> DataFrame:
    """Persistence predictions with intervals from each hall's empirical residual quantiles."""
    t = add_lag_features(training).withColumn(
        "__known_before", F.count("it_power_kw").over(past(KEYS, ORDER)))
    t = t.where(F.col("__known_before") > 0).withColumn("prediction", F.col("it_power_kw_lag_1"))
    resid = t.where(F.col("it_power_kw").isNotNull()).select(
        "hall_id", (F.col("it_power_kw") - F.col("prediction")).alias("r"))
    q = resid.groupBy("hall_id").agg(F.percentile("r", [alpha / 2, 1 - alpha / 2]).alias("__q"))
    j = t.join(q, "hall_id", "left")
    return j.select("hall_id", "timestamp", "prediction", "it_power_kw",
                    (F.col("prediction") + F.col("__q")[0]).alias("lower"),
                    (F.col("prediction") + F.col("__q")[1]).alias("upper"))


def residual_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated 90 % intervals from residual quantiles of a persistence forecast."""
    r = build_residual_interval(build_training_table(spark, data_dir))
    return r.select("hall_id", "timestamp", "prediction", "lower", "upper")


def build_interval_quality(intervals: DataFrame, actual: str = "it_power_kw") -> DataFrame:
    ok = intervals.where(F.col(actual).isNotNull() & F.col("lower").isNotNull() & F.col("upper").isNotNull())
    inside = (F.col(actual) >= F.col("lower")) & (F.col(actual) <= F.col("upper"))
    return ok.groupBy("hall_id").agg(F.count("*").alias("rows"), F.avg(inside.cast("double")).alias("coverage"),
                                     F.avg(F.col("upper") - F.col("lower")).alias("mean_width"))


def interval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage and mean width of the residual intervals per hall."""
    return build_interval_quality(build_residual_interval(build_training_table(spark, data_dir)))


ACCURACY_HORIZONS = [1, 12, 288]


def build_forecast_accuracy(predictions: DataFrame) -> DataFrame:
    """MAPE and nMAE per hall, model and horizon.

    ``predictions`` has hall_id, model, horizon_steps, actual and prediction.
    """
    ok = predictions.where(F.col("actual").isNotNull() & F.col("prediction").isNotNull())
    err = F.abs(F.col("actual") - F.col("prediction"))
    ape = F.when(F.col("actual") != 0, err / F.abs(F.col("actual")) * 100.0)
    return ok.groupBy("hall_id", "model", "horizon_steps").agg(
        F.count("*").alias("rows"), F.avg(ape).alias("mape"),
        F.try_divide(F.avg(err), F.avg(F.abs(F.col("actual")))).alias("nmae"))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of persistence forecasts at horizons of 1, 12 and 288 steps."""
    t = add_lag_features(build_training_table(spark, data_dir)).withColumn(
        "__known_before", F.count("it_power_kw").over(past(KEYS, ORDER)))
    t = t.where(F.col("__known_before") > 0)
    preds = t.select("hall_id", F.col("it_power_kw").alias("actual"), F.explode(F.array(*[
        F.struct(F.lit(h).alias("h"), F.col(f"it_power_kw_lag_{h}").alias("p")) for h in ACCURACY_HORIZONS])).alias("x"))
    preds = preds.select("hall_id", F.lit("persistence").alias("model"), F.col("x.h").alias("horizon_steps"),
                         "actual", F.col("x.p").alias("prediction"))
    return build_forecast_accuracy(preds)
