"""Parsing landed weather responses and issued forecast payloads.

Both arrive as JSON text in a string column. Parsing stays inside Spark (``from_json``,
``try_parse_json``), so each payload is read where it lies and no file passes through the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Landed observation response: response.body.items.item is a list of string-valued records.
LANDING_SCHEMA = ("struct<response:struct<body:struct<items:struct<item:array<"
                  "struct<tm:string,ta:string,hm:string,ws:string>>>>>>")

# Forecast records; numbers are read as text and converted afterwards.
_RECORD = "struct<timestamp:string,outdoor_temp_c:string,outdoor_humidity:string,outdoor_wind_speed:string>"
FORECAST_LIST_KEYS = ["rows", "data", "hourly", "forecasts", "items"]

WEATHER_MEASURES = ["outdoor_temp_c", "outdoor_humidity", "outdoor_wind_speed"]


def to_number(c: Column) -> Column:
    """Text to double; empty, non-numeric, NaN and infinite values become NULL."""
    x = F.trim(c.cast("string")).try_cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def to_timestamp_text(c: Column) -> Column:
    """ISO date-time text (``T`` or space separator) to ``timestamp_ntz``, NULL if invalid."""
    return F.trim(c).try_cast("timestamp_ntz")


def landing_status(landings: DataFrame) -> DataFrame:
    """Each landing with its parsed item list and a quarantine reason (NULL when usable)."""
    items = F.from_json("payload", LANDING_SCHEMA)["response"]["body"]["items"]["item"]
    parsed = landings.withColumns({"__items": items,
                                   "__valid_json": F.expr("try_parse_json(payload)").isNotNull()})
    reason = (F.when(F.col("http_status") != 200, F.concat(F.lit("http_status_"), F.col("http_status").cast("string")))
              .when(~F.col("__valid_json"), F.lit("unparsable_payload"))
              .when(F.col("__items").isNull(), F.lit("no_item_list")))
    return parsed.withColumn("quarantine_reason", reason).drop("__valid_json")


def landing_quarantine(landings: DataFrame) -> DataFrame:
    """Landings that cannot be used, with the reason."""
    return (landing_status(landings).where(F.col("quarantine_reason").isNotNull())
            .select("landing_id", "station_code", "period", "fetched_at", "http_status", "quarantine_reason"))


def landing_items(landings: DataFrame) -> DataFrame:
    """Parsed hourly items of the usable landings, latest fetch per station and period.

    Repeated timestamps of a station keep the first item in payload order (earlier periods
    first). Output: station_code, timestamp and the three measures as doubles.
    """
    usable = landing_status(landings).where(F.col("quarantine_reason").isNull())
    latest = Window.partitionBy("station_code", "period").orderBy(F.col("fetched_at").desc(),
                                                                  F.col("landing_id").desc())
    chosen = (usable.withColumn("__rank", F.row_number().over(latest)).where(F.col("__rank") == 1)
              .select("station_code", "period", F.posexplode("__items").alias("__pos", "__it")))
    rows = chosen.select(
        "station_code", "period", "__pos",
        to_timestamp_text(F.col("__it.tm")).alias("timestamp"),
        to_number(F.col("__it.ta")).alias("outdoor_temp_c"),
        to_number(F.col("__it.hm")).alias("outdoor_humidity"),
        to_number(F.col("__it.ws")).alias("outdoor_wind_speed"),
    ).where(F.col("timestamp").isNotNull())
    first = Window.partitionBy("station_code", "timestamp").orderBy("period", "__pos")
    return (rows.withColumn("__r", F.row_number().over(first)).where(F.col("__r") == 1)
            .select("station_code", "timestamp", *WEATHER_MEASURES))


def forecast_records(forecasts: DataFrame) -> DataFrame:
    """Records of each forecast payload, whatever its shape, with their payload position.

    A payload is a list of records; or an object whose first list-valued key among rows,
    data, hourly, forecasts, items holds them; or a single record with a timestamp.
    Output: forecast_id, site_id, issued_at, __pos, timestamp, measures.
    """
    v = F.expr("try_parse_json(payload)")
    base = forecasts.withColumn("__v", v)
    kind = F.expr("schema_of_variant(__v)")
    as_list = F.expr(f"try_variant_get(__v, '$', 'array<{_RECORD}>')")
    by_key = [F.expr(f"try_variant_get(__v, '$.{k}', 'array<{_RECORD}>')") for k in FORECAST_LIST_KEYS]
    single = F.expr(f"try_variant_get(__v, '$', '{_RECORD}')")
    is_array = kind.startswith("ARRAY")
    is_object = kind.startswith("OBJECT")
    single_ok = F.when(is_object & F.expr("try_variant_get(__v, '$.timestamp', 'string')").isNotNull(),
                       F.array(single))
    records = F.when(is_array, as_list).when(is_object, F.coalesce(*by_key, single_ok))
    exploded = (base.withColumn("__recs", records)
                .select("forecast_id", "site_id", "issued_at",
                        F.posexplode_outer("__recs").alias("__pos", "__r"))
                .where(F.col("__r").isNotNull()))
    return exploded.select(
        "forecast_id", "site_id", "issued_at", "__pos",
        to_timestamp_text(F.col("__r.timestamp")).alias("timestamp"),
        *[to_number(F.col(f"__r.{m}")).alias(m) for m in WEATHER_MEASURES])
