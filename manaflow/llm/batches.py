"""Running a function over (id, text) rows in Arrow batches on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from manaflow.session import ship_package


def map_texts(rows: DataFrame, function: Callable[..., dict[str, list]], schema: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``function`` to the ``text`` column of each batch; ``keep`` columns pass through.

    ``function`` takes a list of texts (None for null) and returns one list per
    new column. ``schema`` names the kept columns first.
    """
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name) for name in keep}
            new = function(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict(columns | {name: pa.array(values) for name, values in new.items()})

    return rows.select(*keep, "text").mapInArrow(run, schema)
