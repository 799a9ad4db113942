"""Readers for source system extracts and warehouse snapshots."""
