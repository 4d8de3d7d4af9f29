"""Structured Streaming jobs for metrics that need lower latency than the daily batch.

Each call processes all data that has arrived since the last call with the same ``out`` folder, then returns the stored
result. Offsets and state are checkpointed there, so an interrupted job resumes without losing or duplicating rows.

Rows can arrive days late and must still be counted, so no job sets a watermark. Stateful deduplication keeps
previously seen IDs in RocksDB, on the executors' disks rather than their heaps.
"""
