"""Named queries: functions of ``(spark, data_dir)`` that run on a directory of source tables.

Queries that write tables use a new scratch warehouse under ``spark.checkpoint.dir``. To persist the
tables, call the underlying ``fairline.jobs`` or ``fairline.streaming`` functions with your own
warehouse.
"""
