"""Quote stream ingestion.

Each micro-batch is merged into the quote log by ``QuoteLog.merge``: rows with no time
or an unknown symbol are set aside, every (symbol, time) keeps the row with the latest
``received_at`` then the highest ``msg_id`` however late it arrives, and the candles that
change by it are emitted as upserts. There is no watermark: a watermark would bound the
state by dropping late quotes, whereas here the state is the stored table, so any lateness
is repaired. Progress is kept in the stream checkpoint, and a batch that was published
before is skipped, so a restart neither loses nor double counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlestack.operators.quote_log import QuoteLog
from candlestack.schemas import QUOTE_FEED
from candlestack.streaming.sources import read_parquet_stream


def start_quote_ingest(
    spark: SparkSession,
    feed_path: str,
    tickers: DataFrame,
    store: QuoteLog,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ingesting the feed files under ``feed_path`` into ``store``."""
    stream = read_parquet_stream(spark, feed_path, QUOTE_FEED, max_files_per_trigger)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, tickers, batch_id)

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_quote_ingest(
    spark: SparkSession,
    feed_path: str,
    tickers: DataFrame,
    store: QuoteLog,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Ingest everything available under ``feed_path`` and stop."""
    query = start_quote_ingest(spark, feed_path, tickers, store, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
