"""Going through the Arrow batches of a task without holding on to the memory of earlier ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches. Arrow's memory pool gives back what it no longer uses between them.

    Spark keeps Python workers for later tasks, and a pool that has grown would
    otherwise stay with an idle worker.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def map_batches(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: T.StructType | str) -> DataFrame:
    """``mapInArrow`` for columns of any name, dots included: ``run`` finds them by their place."""
    return rows.toDF(*(f"c{place}" for place in range(len(rows.columns)))).mapInArrow(run, schema)
