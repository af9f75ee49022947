"""coolant: energy, cooling and forecasting jobs for data-centre telemetry on Apache Spark.

Every job is a chain of DataFrame transformations keyed by a series (hall, station,
site or forecast) so that work spreads across executors by key and Catalyst plans it.
"""

__version__ = "0.1.0"
