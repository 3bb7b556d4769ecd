"""Pipeline stages for `pyspark.ml` that work on any DataFrame and support standard Spark ML persistence."""
