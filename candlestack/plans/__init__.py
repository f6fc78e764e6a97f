"""Jobs of the site, one function per job.

Each job takes a session and the folder holding the input tables
(``<root>/<table>.parquet``), runs on Spark and returns its result as a
DataFrame. Jobs that store tables write them under a fresh folder inside the
session's shared folder (``spark.checkpoint.dir``) unless a store is given.
"""
