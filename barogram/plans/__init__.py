"""Jobs and reports over the raw tables.

Each public function here takes ``(spark, tables_dir)`` (plus optional
parameters), reads the raw tables under ``tables_dir`` and returns a
DataFrame. Jobs that write a table, index or topic do so under a new folder
inside ``spark.checkpoint.dir`` and return what they wrote, read back.
"""
