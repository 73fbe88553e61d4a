"""Structured Streaming jobs: decisions, servicer reports, landing files and application scoring.

Every stream keeps its progress and state in a checkpoint folder and writes
through ``foreachBatch`` into a :class:`~creditlens.sources.tables.TableStore`,
publishing one version per micro-batch id, so a restarted stream neither
loses nor double-counts a batch.
"""
