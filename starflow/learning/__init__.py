"""Delay, fare, passenger segmentation and demand models, trained and scored on Spark.

Each job writes its model and a table of evaluation metrics to its ``output`` directory.
"""
