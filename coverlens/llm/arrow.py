"""Running Arrow functions over texts and adding up fixed-size arrays over all partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def extended(rows: DataFrame, added: str) -> StructType:
    """The schema of ``rows`` followed by the columns declared in ``added``."""
    return StructType([*rows.schema.fields, *StructType.fromDDL(added).fields])


def map_texts(docs: DataFrame, keep: list[Column | str], text: str, added: str,
              compute: Callable[[list[str | None]], list[pa.Array]], rows: int = 256) -> DataFrame:
    """The columns ``keep`` of every document and the columns ``added`` that ``compute`` makes of its text.

    ``compute`` gets up to ``rows`` whole texts at a time.
    """
    kept = docs.select(*keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                columns = [*batch.columns[:-1], *compute(batch.column(batch.num_columns - 1).to_pylist())]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = extended(kept, added)
    names = schema.names
    return docs.select(*keep, F.col(text).alias("__text")).mapInArrow(run, schema)


def sum_over_partitions(rows: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """Apply ``partial`` to each partition's Arrow batches and add up the arrays it returns.

    Every partition contributes one array of ``size`` doubles, whatever its row count, and
    the arrays are added in a tree, so neither a task nor the driver sees more than a few
    of them at a time. Without partitions the sum is all zeros.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.ascontiguousarray(partial(batches), dtype=np.float64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    totals = rows.mapInArrow(run, "total binary").rdd.map(lambda r: np.frombuffer(bytes(r[0]), np.float64))
    return totals.treeAggregate(np.zeros(size), np.add, np.add)
