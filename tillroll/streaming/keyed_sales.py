"""Streaming ingest of order lines into the keyed sales table.

Order lines arrive in any split and order, late rows included. Each micro-batch is
upserted by writing its rows, as they came, under its batch id.
Readers merge the rows of a key over all batches by the rules of the batch load: a key
is in the sales table while it has one distinct row. A replayed micro-batch replaces its
own rows, so nothing is applied twice.

What a micro-batch changes in the sales table follows from its rows and the earlier ones
of the same keys, see :func:`changed_lines`. So no stream holds keys in memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.keys import any_null, keyed_versions, split_by_repeats
from tillroll.plans.loading import ORDER_NUMBER_LENGTH, sales_table
from tillroll.sources.schemas import ORDER_LINES, SALES_COLUMNS, SALES_KEY

ARRIVED = T.StructType([*ORDER_LINES.fields, T.StructField("n_rows", T.LongType()),
                        T.StructField("batch_id", T.LongType())])


def order_line_stream(spark: SparkSession, directory: str, file_pattern: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines read as a stream from Parquet files arriving in ``directory``.

    The declared schema is enforced. ``file_pattern`` limits the stream to matching
    file names, for a directory that also holds other files.
    """
    reader = spark.readStream.schema(ORDER_LINES)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory).select(*SALES_COLUMNS)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of a micro-batch in place of those of an earlier try."""
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def start_sales_ingest(lines: DataFrame, path: str, checkpoint: str,
                       update: Callable[[DataFrame, int], None] | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start upserting ``lines`` into the table at ``path``; resumes from ``checkpoint``.

    ``update`` is called with each micro-batch and its id, once its rows are in the table.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("n_rows", F.lit(1).cast("long")), path, batch_id)
        if update:
            update(batch, batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """What micro-batches have written to ``path``; no rows before the first."""
    empty = spark.createDataFrame([], schema).drop("batch_id")
    empty.write.mode("ignore").parquet(f"{path}/batch_id=-1")
    return spark.read.schema(schema).parquet(path)


def arrived_lines(spark: SparkSession, path: str) -> DataFrame:
    """The rows of every micro-batch, with ``batch_id``; each stands for ``n_rows`` equal ones."""
    return read_batches(spark, path, ARRIVED)


def keyed_tables(arrived: DataFrame, max_key_length: int = ORDER_NUMBER_LENGTH) -> tuple[DataFrame, DataFrame]:
    """The sales table, and the rows it leaves out: those of NULL, too long and conflicting keys, repeats included.

    Repeated keys are looked up once for both.
    """
    bad_key = any_null(SALES_KEY) | (F.length("order_number") > F.lit(max_key_length))
    alone, several = split_by_repeats(arrived.filter(~bad_key), SALES_KEY)
    kept = alone.select(*SALES_COLUMNS).unionByName(sales_table(several, max_key_length)[0])
    versions = keyed_versions(several, SALES_KEY, [c for c in SALES_COLUMNS if c not in SALES_KEY])
    conflicting = versions.filter(~F.col("low").eqNullSafe(F.col("high"))).select(*SALES_KEY)
    left_out = arrived.filter(bad_key).unionByName(several.join(conflicting, SALES_KEY, "left_semi"))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), "n_rows"))
    return kept, left_out.withColumn("_copy", copies).select(*SALES_COLUMNS)


def changed_lines(arrived: DataFrame, batch_id: int) -> DataFrame:
    """Lines that a micro-batch adds to the sales table (``sign`` 1) or takes from it (-1).

    A line of an earlier batch that stays may come with both signs, which cancel out.
    """
    new = arrived.filter(F.col("batch_id") == batch_id)
    earlier = arrived.filter(F.col("batch_id") < batch_id)
    if earlier.isEmpty():
        return sales_table(new)[0].withColumn("sign", F.lit(1))
    first, last = new.agg(F.min("order_number"), F.max("order_number")).first()
    near = earlier.filter(F.col("order_number").between(F.lit(first), F.lit(last)))
    old = near.join(new.select(*SALES_KEY).distinct(), SALES_KEY, "left_semi").checkpoint()
    return (sales_table(old.unionByName(new))[0].withColumn("sign", F.lit(1))
            .unionByName(sales_table(old)[0].withColumn("sign", F.lit(-1))))
