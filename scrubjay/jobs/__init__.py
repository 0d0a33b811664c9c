"""Ready-to-run jobs over the upload tables.

Each job is a function ``job(spark, folder)`` that reads the Parquet tables in
``folder`` (``datasets``, ``staff_rows``, ``customer_rows``, ``recipe_steps``,
``approvals``, ``csv_uploads``, ...) and returns a DataFrame.  Jobs with a
side effect (staging tables, exported files, stream checkpoints) write below
the session's ``spark.checkpoint.dir``.
"""
