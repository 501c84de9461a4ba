"""Ready-made entry points. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Entry points that persist tables write
them to a new folder under ``spark.checkpoint.dir`` and read the result back. To choose the output
location, call the jobs in ``havenmart.plans`` and ``havenmart.streaming`` directly.

A module's ``<module>_sql`` companion provides equivalent DuckDB queries where SQL can express them.
"""
