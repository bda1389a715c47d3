"""Structured Streaming jobs over landing directories.

Every job reads its landing files with a declared schema, keeps its progress
in its own checkpoint folder.  It processes what has landed and stops, or runs
on with a :class:`~loglens.streaming.landing.Schedule`.  Running it again later
resumes from the checkpoint and reads only files it has not yet seen.
"""
