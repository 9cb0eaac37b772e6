"""Job entry points that take ``(spark, data_dir)``, read that directory's input tables and return the result.

Each query recomputes from the raw tables and writes any required tables to a scratch warehouse. To use existing
persisted layers, call the underlying functions in ``plans``, ``statistics`` and ``models`` directly.
"""
