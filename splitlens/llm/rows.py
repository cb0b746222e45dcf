"""Adding results computed from texts to the rows that hold them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitlens.llm.words import text_slices


def per_text(docs: DataFrame, text: str, carry: Sequence[str], results: str,
             start: Callable[[], Callable[[pa.Array], Sequence]]) -> DataFrame:
    """One output row per input row: ``row``, a struct of the ``carry``
    columns as they were, and the columns that the DDL text ``results`` names.

    ``start`` runs once per task and returns a function from a text column to
    the result columns. Inputs keep their names inside ``row``, so they cannot
    clash with results.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL(results)])
    names = schema.names

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = start()
        for batch in text_slices(batches):
            found = [pa.array(x) if not isinstance(x, pa.Array) else x for x in measure(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *found], names)

    return rows.mapInArrow(work, schema)
