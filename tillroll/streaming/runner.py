"""Running the order-line streams for one source folder.

``StreamLayout`` fixes where a source's sales table, results and checkpoints
live: side by side under the warehouse, keyed by the source location so that two
sources never share state. Progress is thus found again by a later session,
whatever its own checkpoint folder is. Running a stream again resumes from its checkpoint; with the
``available_now`` trigger each call processes whatever has arrived and returns.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.loading import DATABASE, product_table
from tillroll.session import checkpoint_root, source_tag, warehouse_root
from tillroll.sources.raw import RawTables
from tillroll.sources.schemas import ORDER_LINES
from tillroll.sources.warehouse import replace_table
from tillroll.streaming import consumers
from tillroll.streaming.keyed_sales import (
    arrived_lines, changed_lines, keyed_tables, order_line_stream, read_batches, start_sales_ingest, write_batch,
)

LAYOUT_VERSION = "v3"


@dataclass(frozen=True)
class OrderLineSource:
    """Where order-line files arrive: a directory, optionally a file-name pattern."""

    directory: str
    file_pattern: str | None = None

    def stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        return order_line_stream(spark, self.directory, self.file_pattern, max_files_per_trigger)

    def tag(self) -> str:
        return source_tag(self.directory, self.file_pattern or "")


@dataclass(frozen=True)
class StreamLayout:
    """The folder of one owner's streams, and the name of its quarantine table."""

    streams: str
    database: str
    quarantine: str

    @classmethod
    def for_source(cls, spark: SparkSession, source: OrderLineSource, owner: str = "shared",
                   database: str = DATABASE) -> "StreamLayout":
        """The layout of one ``owner``: jobs that may run at the same time need one each."""
        tag = f"{LAYOUT_VERSION}-{source.tag()}-{owner}"
        return cls(
            streams=f"{warehouse_root(spark)}/{database}.db/streams/{tag}",
            database=database,
            quarantine=f"sales_quarantine_{source.tag()}_{owner}",
        )

    def lines(self, stream: str) -> str:
        """The lines that a stream has taken in."""
        return f"{self.streams}/{stream}/lines"

    def results(self, stream: str) -> str:
        return f"{self.streams}/{stream}/results"

    def checkpoint(self, stream: str) -> str:
        return f"{self.streams}/{stream}/_checkpoint"


def run_stream(spark: SparkSession, source: OrderLineSource, layout: StreamLayout, stream: str,
               results: Callable[[DataFrame, DataFrame, int], DataFrame] | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in what has arrived at ``source`` (resumable), and return all lines taken in so far.

    ``results`` gives what a micro-batch adds to the stream's results, from the micro-batch,
    all lines taken in and the batch id.
    """
    checkpoint_root(spark)
    path = layout.lines(stream)
    arrived_lines(spark, path)

    def update(batch: DataFrame, batch_id: int) -> None:
        found = results(batch, arrived_lines(batch.sparkSession, path), batch_id)
        write_batch(found, layout.results(stream), batch_id)

    start_sales_ingest(source.stream(spark, max_files_per_trigger), path, layout.checkpoint(stream),
                       update if results else None).awaitTermination()
    return arrived_lines(spark, path)


def stream_load_order_lines(spark: SparkSession, source: OrderLineSource, layout: StreamLayout,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the order-line stream, write its quarantine and return the keyed sales table."""
    arrived = run_stream(spark, source, layout, "sales", max_files_per_trigger=max_files_per_trigger)
    kept, left_out = keyed_tables(arrived)
    replace_table(left_out, layout.database, layout.quarantine)
    return kept


def stream_daily_channel_revenue(spark: SparkSession, source: OrderLineSource, product_feed: DataFrame,
                                 layout: StreamLayout,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep daily revenue per channel current with the stream and return it."""
    products = product_table(product_feed)[0]

    def changes(batch: DataFrame, arrived: DataFrame, batch_id: int) -> DataFrame:
        return consumers.daily_revenue_changes(consumers.analysed(changed_lines(arrived, batch_id)), products)

    run_stream(spark, source, layout, "daily_channel_revenue", changes, max_files_per_trigger)
    return consumers.daily_revenue_result(
        read_batches(spark, layout.results("daily_channel_revenue"), consumers.DAILY_CHANGES))


def stream_customer_first_purchase(spark: SparkSession, source: OrderLineSource, layout: StreamLayout,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each customer's first purchase current with the stream and return it."""
    def changes(batch: DataFrame, arrived: DataFrame, batch_id: int) -> DataFrame:
        return consumers.purchase_day_changes(consumers.analysed(changed_lines(arrived, batch_id)))

    run_stream(spark, source, layout, "customer_first_purchase", changes, max_files_per_trigger)
    return consumers.first_purchase_result(
        read_batches(spark, layout.results("customer_first_purchase"), consumers.PURCHASE_CHANGES))


def stream_quality_counters(spark: SparkSession, source: OrderLineSource, raw: RawTables, layout: StreamLayout,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the order-line fault counters current with the stream and return them."""
    def faults(batch: DataFrame, arrived: DataFrame, batch_id: int) -> DataFrame:
        return consumers.row_fault_counts(batch, raw.shops, raw.product_feed, raw.shoppers)

    arrived = run_stream(spark, source, layout, "row_fault_counts", faults, max_files_per_trigger)
    return consumers.quality_counters_result(
        read_batches(spark, layout.results("row_fault_counts"), consumers.FAULT_COUNTS), arrived)


def run_all(spark: SparkSession, source: OrderLineSource, raw: RawTables, layout: StreamLayout,
            max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Bring the sales table, daily revenue, first purchases and fault counters up to date, in this order."""
    return (
        stream_load_order_lines(spark, source, layout, max_files_per_trigger),
        stream_daily_channel_revenue(spark, source, raw.product_feed, layout, max_files_per_trigger),
        stream_customer_first_purchase(spark, source, layout, max_files_per_trigger),
        stream_quality_counters(spark, source, raw, layout, max_files_per_trigger),
    )


def order_lines_source(folder: str) -> OrderLineSource:
    """The order lines of a raw-table folder, a file or a folder of files, as a stream source."""
    return OrderLineSource(f"{folder.rstrip('/')}/order_lines*.parquet")
