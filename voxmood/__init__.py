"""Speech-emotion analytics on Spark: from recordings to features, models and predictions."""

__version__ = "0.1.0"
