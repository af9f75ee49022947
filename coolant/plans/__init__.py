"""Jobs: each reads the raw tables from a data folder and returns its result DataFrame.

A job function takes ``(spark, data_dir)``; the transformations it chains live in
``coolant.operators`` and ``coolant.functions`` or in the ``build_*`` helpers here, which
take and return DataFrames so jobs compose without re-reading.
"""
