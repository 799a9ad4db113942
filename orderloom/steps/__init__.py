"""Standalone jobs for each load step, for tracing a warehouse value back to its sources.

These jobs run the load's transformations on a data directory and return the intermediate results.
"""
