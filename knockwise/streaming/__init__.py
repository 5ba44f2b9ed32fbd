"""Structured Streaming jobs: staging loads, current contacts and live counts.

Every job keeps its progress in a checkpoint location on shared storage,
so a stopped or failed query restarts where it left off without loading a
file twice or missing one.
"""
