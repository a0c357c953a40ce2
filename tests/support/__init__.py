"""Synthetic test tables and simple, unoptimized reference implementations of the jobs."""
