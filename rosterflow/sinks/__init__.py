"""Sinks: CSV folders and Parquet datasets, guarded against destroying their input."""
