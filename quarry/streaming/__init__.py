"""Structured Streaming jobs over file sources, replayable and restartable.

Each job runs with a checkpoint folder; restarting with the same folder resumes after the
last committed micro-batch, and a replayed batch rewrites exactly the output it wrote before.
"""
