"""Structured Streaming jobs: the inventory snapshot, photo export, service
health per hour and the per-parcel inventory upsert.

Every job takes a source path, a checkpoint path and an output path.  Spark
keeps source offsets and aggregation state in the checkpoint, so a job
stopped at any point resumes without loss; each micro-batch writes its
output under a folder named by batch id and skips a batch already written,
so a replayed batch never duplicates output.
"""
