"""Reusable DataFrame operators.

Each operator takes and returns DataFrames, names its key and date columns as
arguments, and is built from built-in Spark expressions so that Catalyst can
push filters down, prune columns and keep the work inside generated code.
"""
