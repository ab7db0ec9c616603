"""Jobs over a folder of feeds, each ``job(spark, folder) -> DataFrame``."""
