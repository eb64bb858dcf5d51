"""Structured Streaming forms of the sales fact."""

from martforge.streaming.any_arrival import arrived, maintain_fact_any_arrival
from martforge.streaming.fact_stream import (
    LINE_COLUMNS,
    compact_fact,
    maintain_fact,
    read_stream_fact,
    start_fact_stream,
    store_lookups,
)

__all__ = [
    "LINE_COLUMNS",
    "arrived",
    "compact_fact",
    "maintain_fact",
    "maintain_fact_any_arrival",
    "read_stream_fact",
    "start_fact_stream",
    "store_lookups",
]
