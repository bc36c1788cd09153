"""Adding columns to a table of texts from numpy functions over blocks of bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from .text import BLOCK_BYTES, blocks

BlockFunction = Callable[[np.ndarray, np.ndarray], Sequence]


def annotate(docs: DataFrame, fields: dict[str, T.DataType], function: BlockFunction,
             keep: Sequence[str] | None = None, limit: int = BLOCK_BYTES) -> DataFrame:
    """Append one column per field to ``docs``, computed from its ``text``.

    ``function(data, offsets)`` returns an array for each field. ``keep`` names
    the input columns to return (default all); a kept column with the name of
    a new field gives way to it.
    """
    kept = [name for name in (docs.columns if keep is None else keep) if name not in fields]
    source = docs.select(*{*kept, "text"})
    schema = T.StructType([source.schema[name] for name in kept]
                          + [T.StructField(name, kind) for name, kind in fields.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [to_arrow_type(kind) for kind in fields.values()]
        for rows, data, offsets in blocks(batches, limit=limit):
            values = [pa.array(value, kind)
                      for value, kind in zip(function(data, offsets), kinds, strict=True)]
            columns = [rows.column(rows.schema.get_field_index(name)) for name in kept]
            yield pa.RecordBatch.from_arrays(columns + values, names=[*kept, *fields])

    return source.mapInArrow(run, schema)
