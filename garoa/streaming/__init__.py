"""Structured Streaming jobs that keep warehouse tables up to date.

Readings can arrive days late and must still be processed, so no job uses a watermark. Without one,
Spark never evicts state, so the state store holds only aggregates. Row-level state is kept in
date-partitioned tables, and each batch reads only the partitions it affects.
"""
