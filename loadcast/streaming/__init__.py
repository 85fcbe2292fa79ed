"""Structured Streaming jobs: history ingest, running counts, the JSON relay and the online forecast.

Every job reads its source with an explicit schema, writes through a
checkpoint, and is safe to stop and restart: sinks either are Spark's
exactly-once file sink or ``foreachBatch`` writers that replace one batch
partition, so a replayed batch changes nothing.
"""
