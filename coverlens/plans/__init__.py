"""Reports and jobs. Each report is ``report(spark, base, **params) -> DataFrame``."""
