"""Classifiers as Spark ML pipelines: encoding, model families, tuning and scoring."""
