"""End-to-end jobs.  Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

Reference SQL beside a job (a module constant named ``<JOB>_SQL``) states the
same result in DuckDB's dialect over the raw tables, and the test suite checks
the job against it.
"""
