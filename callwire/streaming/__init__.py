"""Structured Streaming jobs: the enricher, the rate counter, the loader and the client.

Sources are Kafka-shaped (topic, partition, offset, timestamp, key, value):
live topics through the Kafka source, or folders of dumped messages through
the file source for replays and tests. Every job checkpoints, and every sink
is either Spark's exactly-once file sink or a `foreachBatch` writer whose
output for a batch id is replaced, not appended, when the batch is replayed.
"""
