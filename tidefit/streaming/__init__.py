"""Streaming jobs.

Each job processes all available data in its input folder, stops, and returns its cumulative result.
When rerun with the same ``output_dir``, it resumes from its checkpoint without losing or duplicating
rows, whether the previous run completed or was killed.

Records and duplicates can arrive arbitrarily late in the feed, so no job sets a watermark, which
would drop those rows. Spark therefore keeps a state key for every message. The state is stored in RocksDB
on the executors' disks, and each micro-batch accesses only its own keys.
"""
