"""Arrow helpers for code that runs inside Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


def map_texts(docs: DataFrame, keep: list[str], text: str, schema: str,
              make: Callable[[], Callable[[Iterator[bytes]], Iterable[tuple]]]) -> DataFrame:
    """One output row per document: the ``keep`` columns, then what is computed from its text.

    ``make`` runs once per task and returns a function that turns the texts of a batch, as
    UTF-8 bytes (a null text is empty), into one tuple each, in order.
    """
    names = [f"k{i}" for i in range(len(keep))]
    slim = docs.select(*(F.col(k).alias(n) for k, n in zip(keep, names)),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    added = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(added))
    output = StructType([StructField(k, slim.schema[n].dataType) for k, n in zip(keep, names)] + added.fields)

    def run(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_texts = make()
        for batch in stream:
            if not batch.num_rows:
                continue
            rows = list(of_texts(x.as_py() for x in batch.column(len(names))))
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), fields)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], *columns], names=keep + [f.name for f in fields])

    return slim.mapInArrow(run, output)


def whole_groups(stream: Iterable[pa.RecordBatch], rows: int = 200_000) -> Iterator[dict[str, np.ndarray]]:
    """Columns of at least ``rows`` rows at a time, cut only where the first column changes.

    The stream must be sorted by its first column. Memory is bounded by ``rows`` plus the
    largest group.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in stream:
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if cut:
            yield _numpy(table.slice(0, cut))
        held = table.slice(cut).combine_chunks().to_batches()
        count = table.num_rows - cut
    if count:
        yield _numpy(pa.Table.from_batches(held))


def _numpy(table: pa.Table) -> dict[str, np.ndarray]:
    return {name: table.column(name).to_numpy() for name in table.column_names}
