"""Streaming jobs.

Each job processes any new input files, updates its tables in ``output_dir`` and returns their
contents. Rerunning it with the same ``output_dir`` resumes from its checkpoint.
Late-arriving rows are never dropped.
"""
