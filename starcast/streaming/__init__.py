"""Structured Streaming jobs over the review feed, score stream and upload folder.

Every job checkpoints its stream position (and state) in a caller-given
folder, so it can be stopped at any point and restarted without loss or
repeats.  Repeated deliveries are told by the keys met so far, so a row counts
however late it arrives; sinks are Spark's exactly-once file sink, or micro-batch
writes that are idempotent per batch id.
"""
