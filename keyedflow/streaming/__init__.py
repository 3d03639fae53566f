"""Structured Streaming versions of the jobs.

Topics are read as streams (Kafka, or landed parquet copies as file streams);
results go to exactly-once file sinks or to kept tables updated each
micro-batch. Every query keeps a checkpoint, so a restart resumes where it
stopped without losing or double counting records.
"""
