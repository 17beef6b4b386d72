"""Batch jobs and reports. Each takes its input DataFrames and destinations as arguments."""
