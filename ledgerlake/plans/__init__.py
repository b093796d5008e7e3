"""Report, check and load jobs. Each ``*_job(spark, root)`` reads the stored tables under ``root``."""
