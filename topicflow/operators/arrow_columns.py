"""Append columns computed by a Python function over Arrow batches, exactly once per row.

A struct-returning pandas UDF whose fields are both filtered on and selected is
evaluated twice, because the optimizer pushes the filter below the projection and
copies the call. ``mapInArrow`` is opaque to the optimizer, so the function runs once
per row; the other columns pass through as Arrow arrays without conversion.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicflow.session import ship_package


def append_columns(
    df: DataFrame,
    input_cols: list[str],
    new_fields: StructType,
    fn: Callable[..., dict[str, list]],
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """``fn(*input_lists) -> {field: list}`` is applied per batch; ``drop`` columns are not passed on."""
    ship_package(SparkSession.active())
    keep = [f for f in df.schema.fields if f.name not in drop]
    out_schema = StructType(keep + list(new_fields.fields))
    keep_names = [f.name for f in keep]
    new_names = [f.name for f in new_fields.fields]
    from pyspark.sql.pandas.types import to_arrow_type

    new_types = [to_arrow_type(f.dataType) for f in new_fields.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = [batch.column(batch.schema.get_field_index(c)).to_pylist() for c in input_cols]
            computed = fn(*inputs)
            arrays = [batch.column(batch.schema.get_field_index(c)) for c in keep_names]
            arrays += [pa.array(computed[n], type=t) for n, t in zip(new_names, new_types)]
            yield pa.RecordBatch.from_arrays(arrays, names=keep_names + new_names)

    return df.mapInArrow(run, out_schema)
