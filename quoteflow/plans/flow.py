"""The whole flow in one batch: vendor replies -> log -> tick table -> lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.plans.ingest import ingest_quotes, published_log
from quoteflow.plans.lake import hourly_lake_etl
from quoteflow.plans.ticks import store_ticks_from_log
from quoteflow.session import ensure_utc, scratch_path


def quotes_to_lake(spark: SparkSession, tables_dir: str, as_of=None,
                   work_path: str | None = None) -> DataFrame:
    """Ingest and publish replies, materialize ticks from the log, run the hourly job.

    Messages carry double prices; the tick consumer reads them back as
    exact decimals of the doubles' shortest text.  Per (ticker, time text)
    the message with the highest seq -- the latest fetch -- wins.  Returns
    the lake rows of the hourly window at ``as_of`` (default: the newest
    tick's hour plus 17 minutes).
    """
    ensure_utc(spark)
    work_path = work_path or scratch_path(spark, "flow")
    log_path = f"{work_path}/log"
    ingest_quotes(spark, tables_dir, log_target=log_path, work_path=f"{work_path}/ingest")
    tick_path = store_ticks_from_log(spark, published_log(spark, log_path),
                                     f"{work_path}/ticks", f"{work_path}/ticks-quarantine")
    return hourly_lake_etl(spark, tables_dir, as_of, lake_path=f"{work_path}/lake",
                           tick_path=tick_path)
