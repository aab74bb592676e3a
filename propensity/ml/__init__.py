"""Encoding, training, tuning and explaining binary classifiers with Spark ML."""
