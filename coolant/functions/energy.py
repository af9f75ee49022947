"""Energy physics of a data hall as column expressions.

The chain is: utilisation -> server power -> IT power -> cooling load -> chiller power
(through the chiller's coefficient of performance, COP) -> total power -> PUE. Missing inputs
give NULL outputs; nothing is silently defaulted unless the rule says so.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coolant.functions.timecols import col

# Default per-server power draw in watts (idle, at full load).
DEFAULT_CPU_IDLE_W = 200.0
DEFAULT_CPU_MAX_W = 500.0
DEFAULT_GPU_IDLE_W = 300.0
DEFAULT_GPU_MAX_W = 1500.0

# Specific heat of air in kJ/(kg K), and the design air mass flow of 50 kg/s per 500 servers.
AIR_CP = 1.005
DESIGN_FLOW_PER_SERVER = 50.0 / 500.0

# Chiller model: COP falls 0.1 per degree above 15 C from 6, never below 2.
COP_BASE = 6.0
COP_SLOPE = 0.1
COP_FLOOR = 2.0
FREE_COOLING_BELOW_C = 15.0
HYBRID_UP_TO_C = 22.0

# Other (lighting, losses) power as a share of IT power, and the best-in-class PUE.
OTHER_POWER_SHARE = 0.05
BEST_PUE = 1.09


def server_watts(u, idle_w, max_w) -> Column:
    """Linear power model of one server: idle + (max - idle) * u."""
    idle, peak = col(idle_w), col(max_w)
    return idle + (peak - idle) * col(u)


def fleet_it_kw(cpu_w, n_cpu, gpu_w, n_gpu) -> Column:
    """IT power of a fleet in kW; a missing GPU count means no GPU servers."""
    return (col(cpu_w) * col(n_cpu) + col(gpu_w) * F.coalesce(col(n_gpu), F.lit(0))) / 1000.0


def design_flow_kg_s(n_cpu, n_gpu) -> Column:
    """Design air mass flow for a fleet: 50 kg/s per 500 servers."""
    return F.lit(DESIGN_FLOW_PER_SERVER) * (col(n_cpu) + F.coalesce(col(n_gpu), F.lit(0)))


def airflow_load_kw(flow, supply_c, return_c) -> Column:
    """Heat carried by an air stream: m * c_p * (return - supply); NULL if any input is."""
    return col(flow) * F.lit(AIR_CP) * (col(return_c) - col(supply_c))


def cop(outdoor_c) -> Column:
    t = col(outdoor_c)
    return F.when(t.isNotNull(),
                  F.greatest(F.lit(COP_FLOOR), F.lit(COP_BASE) - F.lit(COP_SLOPE) * (t - FREE_COOLING_BELOW_C)))


def chiller_mode(outdoor_c) -> Column:
    """Cooling mode of the plant: below 15 C free cooling, up to 22 C hybrid, else chiller."""
    t = col(outdoor_c)
    return (F.when(t.isNull(), F.lit(None).cast("string"))
            .when(t < FREE_COOLING_BELOW_C, "free_cooling")
            .when(t <= HYBRID_UP_TO_C, "hybrid")
            .otherwise("chiller"))


def chiller_kw(load_kw, outdoor_c) -> Column:
    """Electric power of the chiller for a cooling load at an outdoor temperature.

    Free cooling needs no chiller; in the hybrid band the chiller carries the share
    (T - 15) / 7 of the load.
    """
    q, t = col(load_kw), col(outdoor_c)
    c = cop(t)
    return (F.when(q.isNull() | t.isNull(), F.lit(None).cast("double"))
            .when(t < FREE_COOLING_BELOW_C, F.lit(0.0))
            .when(t <= HYBRID_UP_TO_C, q * ((t - FREE_COOLING_BELOW_C) / (HYBRID_UP_TO_C - FREE_COOLING_BELOW_C)) / c)
            .otherwise(q / c))


def other_kw(it_kw) -> Column:
    return F.lit(OTHER_POWER_SHARE) * col(it_kw)


def pue(total_kw, it_kw) -> Column:
    """Total power over IT power; NULL when IT power is zero or missing."""
    return F.try_divide(col(total_kw), col(it_kw))


def energy_balance_columns(outdoor_c, it_kw) -> dict[str, Column]:
    """Modelled cooling load, chiller, other and total power and PUE from (T, IT)."""
    t, it = col(outdoor_c), col(it_kw)
    chiller = chiller_kw(it, t)
    total = it + chiller + other_kw(it)
    return {
        "cooling_load_kw": it,
        "cooling_mode": chiller_mode(t),
        "cop": cop(t),
        "chiller_power_kw": chiller,
        "cooling_power_kw": chiller,
        "other_power_kw": other_kw(it),
        "total_power_kw": total,
        "pue": pue(total, it),
    }


def free_cooling_efficiency(outdoor_c, humidity, supply_c) -> Column:
    """Share of the load that outside air can carry, in [0, 1].

    Product of a temperature term (1 below 15 C, falling to 0 at 22 C), a humidity term
    (penalty above 50 %) and a supply-margin term clamped to [0.8, 1].
    """
    t, h, s = col(outdoor_c), col(humidity), col(supply_c)
    temp_term = (F.when(t < FREE_COOLING_BELOW_C, F.lit(1.0))
                 .when(t < HYBRID_UP_TO_C, 1.0 - (t - FREE_COOLING_BELOW_C) / (HYBRID_UP_TO_C - FREE_COOLING_BELOW_C))
                 .otherwise(F.lit(0.0)))
    hum_term = 1.0 - F.greatest(F.lit(0.0), (h - 50.0) / 500.0)
    margin = F.least(F.lit(1.0), F.greatest(F.lit(0.8), 1.0 + 0.02 * (s - t)))
    e = F.least(F.lit(1.0), F.greatest(F.lit(0.0), temp_term * hum_term * margin))
    return F.when(t.isNotNull(), e)


def free_cooling_columns(load_kw, efficiency) -> dict[str, Column]:
    q, e = col(load_kw), col(efficiency)
    ok = q.isNotNull() & e.isNotNull()
    return {
        "efficiency": F.when(ok, e),
        "available": F.when(ok, e > 0),
        "cooling_kw": F.when(ok, q * e),
        "fan_kw": F.when(ok, q * (0.035 * e + 0.08 * (1.0 - e))),
        "regime": (F.when(~ok, F.lit(None).cast("string"))
                   .when(e >= 0.99, "full").when(e > 0, "mixed").otherwise("mechanical")),
    }


def return_air_c(supply_c, load_kw, flow_kg_s, chiller_ratio=1.0) -> Column:
    """Return-air temperature: supply + load/(m c_p), plus the heat the chiller cannot remove."""
    s, q, m, r = col(supply_c), col(load_kw), col(flow_kg_s), col(chiller_ratio)
    mc = m * F.lit(AIR_CP)
    return s + F.try_divide(q, mc) + F.try_divide(q * (1.0 - r), mc)


def inlet_adjusted_it_kw(u, inlet_c) -> Column:
    """IT power estimate from utilisation and server inlet temperature, floored at 0."""
    return F.greatest(F.lit(0.0), 98.268 * (-1.0 + col(u) + 0.0667 * col(inlet_c)))
