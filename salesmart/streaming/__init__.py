"""Structured Streaming ingest of the daily drop files."""

from salesmart.streaming.drops import (
    DROP_LINE_SCHEMA, SalesDropBatchWriter, monthly_sales, read_drop_stream, sales_drop_lines,
    start_sales_drop_stream,
)

__all__ = ["DROP_LINE_SCHEMA", "SalesDropBatchWriter", "monthly_sales", "read_drop_stream",
           "sales_drop_lines", "start_sales_drop_stream"]
