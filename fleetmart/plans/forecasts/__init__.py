"""Spark MLlib models trained on historical fleet data."""
