"""Sales warehouse on Spark.

Loads raw CRM and ERP extracts (bronze), cleanses them (silver), builds a
sales star schema (gold) and runs trend, ranking, segmentation, report and
data-quality queries on it.  Every step is a DataFrame transformation, so
Catalyst plans it and the work runs on the executors.
"""

DEFAULT_AS_OF = "2025-03-15"

__all__ = ["DEFAULT_AS_OF"]
