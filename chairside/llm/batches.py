"""Run Python over one column in Arrow batches while the rows' other columns pass through."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

ARROW_TYPES = {
    "string": pa.string(), "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "array<int>": pa.list_(pa.int32()), "array<double>": pa.list_(pa.float64()), "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


def add_columns(
    rows: DataFrame,
    column: str,
    added: dict[str, str],
    start: Callable[[], Callable[[pa.Array], Sequence]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``rows`` with the columns ``added`` (name to type) computed from ``column``.

    ``start`` runs once per task and returns the function that turns one batch of ``column``
    into one sequence per added column. ``keep`` names the columns to pass through (all by
    default); a column of the same name as an added one is replaced. A batch holds at most
    ``spark.sql.execution.arrow.maxBytesPerBatch``, so memory stays bounded for long texts.
    """
    kept = [c for c in (rows.columns if keep is None else keep) if c not in added]
    source = kept if column in kept else [*kept, column]
    types = [ARROW_TYPES[t] for t in added.values()]
    schema = StructType([rows.schema[c] for c in kept])
    for name, kind in added.items():
        schema = schema.add(name, DataType.fromDDL(kind))

    def run(batches):
        work = start()
        for batch in batches:
            if batch.num_rows:
                made = [
                    x.cast(t) if isinstance(x, pa.Array) else pa.array(x, t)
                    for x, t in zip(work(batch.column(source.index(column))), types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *made], [*kept, *added])

    return rows.select(*source).mapInArrow(run, schema)


def per_text(function: Callable[[bytes], tuple]) -> Callable[[pa.Array], Sequence]:
    """Batch function that applies ``function`` to each text's UTF-8 bytes; NULL counts as empty."""

    def work(texts: pa.Array) -> Sequence:
        return list(zip(*(function(t or b"") for t in texts.cast(pa.binary()).to_pylist()), strict=True))

    return work
