"""The reports and tables users ask for; each job takes ``(spark, root)``."""
