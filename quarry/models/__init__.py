"""Feature encoding, model fitting, scoring, evaluation and tuning on ``pyspark.ml``."""
