"""Structured Streaming jobs: checkpointed, restartable, exactly-once sinks.

Every sink writes a micro-batch to its own ``_epoch=<id>`` folder with
overwrite. Spark replays an unfinished micro-batch after a restart with the
same id and the same input, so the replay replaces its earlier partial output:
nothing is lost or counted twice.
"""
