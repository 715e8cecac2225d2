"""tidelog: a PySpark-native streaming log lakehouse for order-gateway logs.

Subpackages: ``functions`` (column builders for envelopes, log lines, regex
rules and times), ``sources`` (the message topic and tables, batch or
stream), ``operators`` (DataFrame operators), ``streaming`` (loads, refine
jobs and streaming state) and ``plans`` (named jobs over a folder of
tables, and DuckDB statements of their results).
"""
