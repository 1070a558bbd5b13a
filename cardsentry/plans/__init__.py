"""Batch jobs and named entry points over a folder of tables."""
