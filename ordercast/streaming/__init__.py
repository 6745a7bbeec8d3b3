"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job processes the files that have arrived since its last run, stops, and returns its table.
Rerun it with the same ``output_dir`` to resume from its checkpoint. If ``every`` is set to a
trigger interval, such as ``"5 minutes"``, the job keeps running and polls for new files instead.
"""
