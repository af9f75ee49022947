"""Cooling control rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coolant.functions.energy import FREE_COOLING_BELOW_C, HYBRID_UP_TO_C
from coolant.functions.timecols import col


def recommendation_columns(outdoor_c) -> dict[str, Column]:
    """Rule-based mode, supply-air setpoint and free-cooling ratio at an outdoor temperature.

    Below 15 C: free cooling at 22 C supply, ratio 1. From 15 to 22 C: hybrid at 20 C with
    ratio 1 - (T - 15)/7. Above 22 C: chiller at 18 C, ratio 0. NULL temperature gives NULLs.
    """
    t = col(outdoor_c)
    known = t.isNotNull()
    free = t < FREE_COOLING_BELOW_C
    hybrid = t <= HYBRID_UP_TO_C
    return {
        "cooling_mode": (F.when(~known, F.lit(None).cast("string")).when(free, "free_cooling")
                         .when(hybrid, "hybrid").otherwise("chiller")),
        "supply_air_temp_setpoint_c": (F.when(~known, F.lit(None).cast("double")).when(free, 22.0)
                                       .when(hybrid, 20.0).otherwise(18.0)),
        "free_cooling_ratio": (F.when(~known, F.lit(None).cast("double")).when(free, 1.0)
                               .when(hybrid, 1.0 - (t - FREE_COOLING_BELOW_C) / (HYBRID_UP_TO_C - FREE_COOLING_BELOW_C))
                               .otherwise(0.0)),
    }


def forecast_cooling_mode(outdoor_c) -> Column:
    """Mode used on forecasts: unknown temperature counts as chiller, and 15 C is free cooling."""
    t = col(outdoor_c)
    return (F.when(t.isNull(), "chiller").when(t <= FREE_COOLING_BELOW_C, "free_cooling")
            .when(t <= HYBRID_UP_TO_C, "hybrid").otherwise("chiller"))


def prediction_bounds(pred, margin: float) -> tuple[Column, Column]:
    """Fixed relative margin around a prediction: (p (1 - r), p (1 + r))."""
    p = col(pred)
    return p * (1.0 - margin), p * (1.0 + margin)


# Relative margins of the fixed prediction bounds.
IT_LOAD_MARGIN = 0.10
COOLING_MARGIN = 0.12
