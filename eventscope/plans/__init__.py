"""The analytics jobs, one function per query taking ``(spark, base_dir)``."""
