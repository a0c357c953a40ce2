"""Structured Streaming jobs.

Each job stores its checkpoint and tables under ``out_dir``; rerunning it with the same folder
resumes from the checkpoint. By default a job processes all available data and returns its result table.
"""
