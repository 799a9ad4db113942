"""Orderloom: load, validate and analyse an e-commerce order warehouse with Spark."""
