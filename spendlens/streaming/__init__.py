"""Structured Streaming jobs that update stored tables as reports and touchpoints arrive.

Corrections arrive weeks late and duplicates at any time, and no data may be lost or double-counted. A watermark
would drop late records, and a state store without one would grow unbounded. Deduplication state is therefore kept in
a date-partitioned log, and each micro-batch scans only the partitions it affects. Every step of a batch is
idempotent, which turns Spark's at-least-once delivery into exactly-once results.
"""
