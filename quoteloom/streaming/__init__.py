"""Structured Streaming forms of the stateful jobs.

Each job takes streaming DataFrames (any source with the table's schema:
Kafka envelopes decoded upstream, or a landing folder of files), keeps its
state in Spark's state store or in tables below the shared folder, and
writes with a checkpoint so a stopped or failed query restarts where it
left off without losing or repeating rows.
"""
