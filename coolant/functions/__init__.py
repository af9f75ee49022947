"""Column expressions: time arithmetic, energy physics and control rules.

All of them build native Spark expressions, so they run inside whole-stage code generation.
Arguments accept a Column, a column name or a Python number.
"""
