"""Columns computed from whole texts, next to the rows they belong to."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickboard.llm.words import chunks

#: Names of columns that operators add for their own use, unlikely in any table.
ROW, REPEATED = "__row__", "__repeated__"


def with_text_columns(docs: DataFrame, text: str, added: str, compute: Callable[[np.ndarray, np.ndarray], list[pa.Array]]) -> DataFrame:
    """`docs` with the columns that `compute` makes from texts data[at[i]:at[i + 1]].

    `added` is their schema; columns of `docs` with these names are replaced.
    Null texts reach `compute` as empty ones. Rows keep their partitions.
    """
    new = T.StructType.fromDDL(added)
    rest = docs.drop(*(n for n in new.names if n.lower() != text.lower()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in chunks(batch, text):
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(data, at)], names=[*part.schema.names, *new.names])

    return rest.mapInArrow(run, T.StructType(rest.schema.fields + new.fields))
