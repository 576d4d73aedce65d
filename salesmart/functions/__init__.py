"""Column expressions: cleansing rules, code mappings, calendar arithmetic and
business measures.  Each returns a :class:`pyspark.sql.Column` built from
built-in functions, so it runs inside whole-stage code generation."""
from salesmart.functions.cleanse import (
    cast_with_default, null_future_dates, parse_int_date, remove_separator, repair_price,
    repair_sales, split_product_key, strip_prefix, trim_columns, trim_spaces,
)
from salesmart.functions.codes import (
    band, map_codes, map_country, map_gender, map_product_line, prefer_source,
)

__all__ = [
    
    "cast_with_default", "null_future_dates", "parse_int_date", "remove_separator",
    "repair_price", "repair_sales", "split_product_key", "strip_prefix", "trim_columns", "trim_spaces",
    "band", "map_codes", "map_country", "map_gender", "map_product_line", "prefer_source",
    
    
]
