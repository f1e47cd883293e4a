"""Structured Streaming versions of ingestion and of the gold and quality summaries."""

from layerworks.streaming.ingest import read_landing, stream_ingest, stream_table
from layerworks.streaming.summaries import stream_product_summary, stream_quality_counts

__all__ = [
    "read_landing",
    "stream_ingest",
    "stream_product_summary",
    "stream_quality_counts",
    "stream_table",
]
