"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job takes a streaming DataFrame and an output table path, and returns the started query.
By default the query processes all available data and stops; with a trigger interval in ``every``,
such as ``"5 minutes"``, it keeps running. Checkpoints are stored in the table's folder, so a job
restarted on the same path resumes without losing or duplicating rows.
"""
