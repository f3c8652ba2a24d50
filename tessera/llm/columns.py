"""Running vectorized text functions over a DataFrame's texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.bytetext import Piece, pieces


def fresh_name(taken: Iterable[str], wanted: str) -> str:
    """``wanted``, or the same with underscores added while a column already has that name."""
    names = {name.lower() for name in taken}
    while wanted.lower() in names:
        wanted += "_"
    return wanted


def with_text_columns(df: DataFrame, text: str, keep: Sequence[str], added: str,
                      make: Callable[[], Callable[[Piece], Sequence]]) -> DataFrame:
    """The columns ``keep`` of ``df`` followed by columns computed from each whole text.

    ``added`` is the DDL of the new columns. ``make`` runs once per task and returns a function
    from a piece (a run of whole texts) to one array per new column, with one value per text.
    New columns never replace kept ones: the caller picks ``keep`` without clashing names.
    """
    new = T.StructType.fromDDL(added)
    schema = T.StructType([df.schema[name] for name in keep] + list(new.fields))
    n, position = len(keep), keep.index(text) if text in keep else len(keep)  # a kept text travels once

    def run(batches):
        compute = None
        for batch in batches:
            if not batch.num_rows:
                continue
            compute = compute or make()
            parts = [[pa.array(values) for values in compute(piece)]
                     for piece in pieces(batch.column(position))]
            columns = [pa.concat_arrays(group) for group in zip(*parts, strict=True)]
            yield pa.RecordBatch.from_arrays(batch.columns[:n] + columns, names=schema.names)

    chosen = [F.col(f"`{name}`") for name in keep]
    if position == n:
        chosen.append(F.col(f"`{text}`").alias(fresh_name(keep, "_text")))
    return df.select(*chosen).mapInArrow(run, schema)


def map_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str], schema: str,
               make: Callable[[], Callable[..., Sequence | None]], together: bool = False) -> DataFrame:
    """Run a function on the rows of each group of equal integer ``keys``, many groups per task.

    Rows are shuffled by ``keys`` and sorted by ``keys`` and ``order``. The function gets the other
    columns of one group (NumPy arrays for numbers, lists for the rest) and returns one array per
    output column, or None. Callers bound the size of a group. With ``together``, the function gets
    all groups of a batch at once, for work that needs equal keys in one place but no more.
    """
    names = [*keys, *[name for name in df.columns if name not in keys]]
    n_keys = len(keys)
    out_names = [field.name for field in T.StructType.fromDDL(schema)]

    def plain(column: pa.ChunkedArray):
        return column.to_numpy() if pa.types.is_integer(column.type) else column.to_pylist()

    def run(batches):
        compute, rest = make(), None

        def results(table: pa.Table, bounds):
            columns = [plain(column) for column in table.columns[n_keys:]]
            found = [r for a, b in zip(bounds[:-1], bounds[1:], strict=True)
                     if (r := compute(*[column[a:b] for column in columns])) is not None]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([pa.array(x) for x in column]) for column in zip(*found, strict=True)], names=out_names)

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            changed = np.zeros(table.num_rows, bool)
            for column in table.columns[:n_keys]:
                values = column.to_numpy()
                changed[1:] |= values[1:] != values[:-1]
            bounds = np.concatenate([[0], np.flatnonzero(changed)])
            if together:  # whole groups of some thousand rows at a time
                bounds = bounds[np.unique(np.append(np.searchsorted(bounds, range(0, int(bounds[-1]), 2048)), len(bounds) - 1))]
            yield from results(table, bounds.tolist())
            rest = table.slice(int(bounds[-1]))  # the last group may go on in the next batch
        if rest is not None:
            yield from results(rest, [0, rest.num_rows])

    grouped = df.select(*names).repartition(*keys).sortWithinPartitions(*keys, *order)
    return grouped.mapInArrow(run, schema)
