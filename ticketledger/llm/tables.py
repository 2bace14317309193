"""Tables between steps: written to the cluster's shared folder, or cut into runs inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ticketledger.session import new_work_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a table that was written once and is read back.

    Cuts the lineage, so that a lost executor costs no recomputation of earlier steps.
    Spark also knows a written table's size: it broadcasts a small one in joins and
    shuffles a large one.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Sorted batches, cut where the key columns change."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        values = list(zip(*(batch.column(key).to_pylist() for key in keys)))
        start = 0
        for at, value in enumerate(values):
            if value != last:
                if at > start:
                    held.append(batch.slice(start, at - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], at, value
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def with_own_names(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with its columns renamed so that none can clash with a computed one, and the old names by new name."""
    names = {f"own_{i}": name for i, name in enumerate(df.columns)}
    return df.toDF(*names), names
