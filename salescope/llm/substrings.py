"""Removing passages of consecutive words that an earlier document already has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from .repeats import Units, repeated_spans, span_marks, with_spans
from .text import SPACE, blocks, strings, window_hashes, words


def remove_repeats(docs: DataFrame, width: int = 50, seed: int = 8,
                   single_spaces: bool = False) -> DataFrame:
    """Drop every word in a window of ``width`` words that also starts in a smaller ``doc_id``.

    Returns the rows of ``docs`` with what is left in ``text``, followed by
    ``n_words`` (before) and ``n_removed``. White space after a kept word
    stays, or becomes one space with ``single_spaces``. Windows are judged on
    the input. Windows travel as super-k-mers: consecutive ones with the same
    minimiser are one packed string, and sorting their hashes in the bucket
    finds the smallest ``doc_id`` of each. A NULL text stays NULL and has no
    words; rows that share an id never remove from each other; a NULL id
    counts as the smallest.
    """
    units = Units(True, width, seed)
    names = [name for name in docs.columns if name not in ("n_words", "n_removed")]

    def judge(data: np.ndarray, values: np.ndarray, places: np.ndarray, ids: np.ndarray) -> np.ndarray:
        hashes = window_hashes(values, width)[places]
        order = np.lexsort((ids, hashes))
        fresh = np.ones(len(order), bool)
        fresh[1:] = hashes[order[1:]] != hashes[order[:-1]]
        smallest = ids[order][np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
        late = np.zeros(len(order), bool)
        late[order] = ids[order] > smallest
        return np.flatnonzero(late)

    spans = repeated_spans(docs, units, True, judge)
    schema = T.StructType([docs.schema[name] for name in names]
                          + [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    kinds = [to_arrow_type(field.dataType) for field in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            starts, ends, first = words(data, offsets)
            drop = span_marks(rows.column(rows.num_columns - 1), first)
            sums = lambda marks: np.diff(np.concatenate(([0], np.cumsum(marks)))[first])
            text, stops = keep_words(data, offsets, starts, ends, first, drop, single_spaces)
            kept = strings(text, stops, pa.string())
            source = rows.column(names.index("text"))
            kept = pa.array(kept.to_numpy(False), pa.string(), mask=source.is_null().to_numpy(False))
            columns = [kept if name == "text" else rows.column(k) for k, name in enumerate(names)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.diff(first)), pa.array(sums(drop))], schema=pa.schema(
                    list(zip(schema.names, kinds, strict=True))))

    return with_spans(docs, names, spans).mapInArrow(run, schema)


def keep_words(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               first: np.ndarray, drop: np.ndarray, single_spaces: bool) -> tuple[np.ndarray, np.ndarray]:
    """The texts without the dropped words, and where each ends. A word goes with the white
    space after it."""
    if not len(data):
        return data, offsets[1:]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    if single_spaces:
        keep = ~SPACE[data]
        keep[ends[ends < offsets[owner + 1]]] = True
        data = np.where(SPACE[data], np.uint8(32), data)
    else:
        keep = np.ones(len(data), bool)
    follows = np.append(starts[1:], len(data))[:len(starts)]
    follows = np.minimum(follows, offsets[owner + 1])
    steps = np.zeros(len(data) + 1, np.int64)
    np.add.at(steps, starts[drop], 1)
    np.add.at(steps, follows[drop], -1)
    keep &= np.cumsum(steps[:-1]) == 0
    if single_spaces:
        left = np.flatnonzero(~drop)
        last = left[np.append(owner[left][1:] != owner[left][:-1], len(left) > 0)[:len(left)]]
        tail = ends[last]
        keep[tail[tail < offsets[owner[last] + 1]]] = False
    return data[keep], np.concatenate(([0], np.cumsum(keep)))[offsets[1:]]
