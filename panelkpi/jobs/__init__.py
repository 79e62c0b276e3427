"""Ready-made panel reports.

Each public job takes ``(spark, data_dir)``: a Spark session and a folder holding one Parquet
file per panel table (``movements.parquet``, ``monthly_weights.parquet`` ...).  Reference SQL
constants beside a job state the same result in plain SQL over those tables; the tests compare
the two.
"""
