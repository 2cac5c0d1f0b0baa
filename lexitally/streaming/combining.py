"""Map-side partial aggregation for streams, which stateful operators do not perform themselves."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

_BUFFER_BYTES = 16 << 20


def map_side_combine(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partially aggregate rows by `keys`, taking the minimum of every other column.

    Each buffer of a task's input yields one row per key, so even a heavily skewed key sends only
    a few rows to the task that holds its state.
    """
    value_columns = [name for name in df.columns if name not in keys]
    df = df.select(*keys, *value_columns)

    def aggregate_buffer(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(buffer).group_by(list(keys), use_threads=False)
        aggregated = groups.aggregate([(name, "min") for name in value_columns])
        return aggregated.rename_columns([*keys, *value_columns]).to_batches()

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _BUFFER_BYTES:
                yield from aggregate_buffer(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from aggregate_buffer(buffer)

    return df.mapInArrow(combine_partition, df.schema.toNullable())
