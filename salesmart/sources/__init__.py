"""Reading extracts and writing warehouse tables."""

from salesmart.sources.extracts import conform_schema, csv_ingest, read_extract, read_extracts

__all__ = ["conform_schema", "csv_ingest", "read_extract", "read_extracts"]
