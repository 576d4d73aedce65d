"""Stream ingest: the final rows equal the batch result, across a stop and
restart, and a replayed micro-batch stores nothing twice."""

from pyspark.sql import functions as F

from conftest import assert_matches_sql
from salesmart import jobs
from salesmart.sources.extracts import read_extract
from salesmart.streaming import drops as streaming
from salesmart.streaming import (
    SalesDropBatchWriter, sales_drop_lines,
)


def _bag(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_replayed_batch_is_stored_once(spark, small, tmp_path):
    out = str(tmp_path / "out")
    batch = read_extract(spark, small, "extract_files").where(
        F.col("file_name").startswith("crm/sales_details/2025-01-0"))
    writer = SalesDropBatchWriter(out)
    writer(batch, 0)
    first = sales_drop_lines(spark, out).count()
    writer(batch, 0)
    assert sales_drop_lines(spark, out).count() == first
    writer(batch, 1)
    assert sales_drop_lines(spark, out).count() == first


def test_stream_jobs_resume_and_match_sql(spark, small):
    for job, sql in ((jobs.stream_sales_drops, streaming.STREAM_SALES_DROPS_SQL),
                     (jobs.stream_monthly_sales, streaming.STREAM_MONTHLY_SALES_SQL)):
        for _ in range(2):
            assert_matches_sql(job(spark, small), small, sql)
