"""Jobs over a base folder of tables: each is a function of ``(spark, base_dir, ...)``.

A job reads the tables it needs from ``base_dir``, runs its operators and
returns a DataFrame. Jobs that keep state write it under the session's
``spark.checkpoint.dir`` and return the written tables.
"""
