"""Restartable Structured Streaming jobs.

Each job reads a growing folder of Parquet files with the file source,
keeps its progress (and any aggregation state) in a checkpoint folder, and
writes through an exactly-once sink: either the Parquet file sink, whose
commit log hides files of unfinished batches, or ``foreachBatch`` writing
one folder per batch id, which a replayed batch simply overwrites.
Stopping a job at any point and starting it again with the same folders
gives the same final table.
"""
