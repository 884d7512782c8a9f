"""Batch jobs. Each takes a SparkSession and a data folder and returns a DataFrame.

Jobs that write also take an ``output`` folder. If it is omitted, they write to a new scratch
folder that exists until the application ends. Jobs never modify their input.
"""
