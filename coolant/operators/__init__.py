"""DataFrame-to-DataFrame operators over keyed time series.

Every operator takes the series key columns and an explicit order, so windows partition by
series and one shuffle serves all windows that share a partitioning.
"""
