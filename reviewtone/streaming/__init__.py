"""Structured Streaming jobs that process an input table incrementally as files arrive.

Each job resumes from its checkpoint in ``output_dir`` and returns its output table.
Arrival order, batch boundaries, duplicate deliveries and restarts do not change the result.
"""
