"""Query plans: one function per job, each taking ``(spark, folder)`` and returning a DataFrame.

``folder`` holds the raw input tables as Parquet (``<name>.parquet``).
"""
