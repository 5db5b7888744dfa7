"""End-to-end jobs over a folder of stored trip tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``bike_lines``, ``bike_archives``, ``ride_trips``, ``ride_trips_legacy``,
each stored as ``<name>.parquet``) and returns a DataFrame.  Jobs that
store results write them into a fresh run folder under the shared work
folder (``spark.checkpoint.dir``) unless given ``out_dir``, and return the
stored result read back.
"""
