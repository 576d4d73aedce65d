"""The six raw extracts: typed CSV scans, Parquet scans and schema conformance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from salesmart.schemas import BRONZE, MAX_TEXT_LENGTH, TABLE_NAMES

#: Stand-in for NULL that never occurs in the data, so that only an unquoted
#: empty field becomes NULL while a quoted empty field ("") stays empty text.
_NULL_SENTINEL = "\u0001"


def read_extract(spark: SparkSession, folder: str, name: str,
                 min_partitions: int | None = None) -> DataFrame:
    """One extract stored as Parquet at ``folder/name.parquet``.

    A Parquet file is split by row groups, so an extract written as one large
    row group is read by few tasks.  When ``min_partitions`` is given and the
    scan yields fewer partitions, rows are spread round-robin over that many
    partitions.  Filters and column pruning still reach the scan (the exchange
    sits above them), and Spark sorts before a round-robin exchange so that a
    retried task gets the same rows.  A delivery of many files or row groups is
    read as it is, without the exchange.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def read_extracts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six extracts of one delivery, by table name."""
    return {name: read_extract(spark, folder, name) for name in TABLE_NAMES}


def csv_ingest(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Typed scan of a comma-separated extract with a header line.

    Fields bind by position, padding is kept, an unquoted empty field is NULL,
    ``""`` is the empty string, and a malformed row fails the job.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", True)
            .option("mode", "FAILFAST")
            .option("quote", '"').option("escape", '"')
            .option("nullValue", _NULL_SENTINEL)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def conform_schema(df: DataFrame, schema: StructType, table: str = "") -> DataFrame:
    """Select ``schema``'s columns by name with its types; text longer than the
    warehouse limit raises an error naming ``table`` and the column."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if isinstance(field.dataType, StringType):
            msg = f"{table}.{field.name}: text longer than {MAX_TEXT_LENGTH} characters"
            c = F.when(F.length(c) > MAX_TEXT_LENGTH, F.raise_error(F.lit(msg)).cast("string")).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def bronze_schema(name: str) -> StructType:
    """Declared bronze schema of an extract."""
    return BRONZE[name]
