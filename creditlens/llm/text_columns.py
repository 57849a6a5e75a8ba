"""Column functions that read whole texts in Python, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from creditlens.llm.text_batches import TextSlice, text_slices


def per_text(
    start: Callable[[], Callable[[TextSlice], Sequence]], returns: str
) -> Callable[[Column | str], Column]:
    """A column function over a text column, with a struct of the fields ``returns`` as its result.

    ``start`` runs once in each task. It gives the function that turns a slice of texts
    into the values of each field, one for each text. Only the texts go to Python; the
    other columns of a row stay where they are.
    """
    schema = StructType.fromDDL(returns)
    kind = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        step = start()
        for texts in columns:
            batch, parts = pa.RecordBatch.from_arrays([texts], ["text"]), []
            for part in text_slices(batch, "text"):
                values = [pa.array(column, field.type) for column, field in zip(step(part), kind)]
                parts.append(pa.StructArray.from_arrays(values, fields=list(kind)))
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    return run
