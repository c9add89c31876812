"""ferry: replicate keyed tables and prove the copy right, on Spark.

The library copies keyed tables in resumable key ranges, folds a change-data-capture log of
inserts, updates and deletes into them (in batch or with Structured Streaming) so that stale data
never overwrites newer data, and reconciles source against target with counts, checksums,
aggregate checks and field-level diffs. Every operator takes and returns DataFrames.
"""

__all__ = ["spec"]
