"""Serialization of row batches into compressed payloads, which are far cheaper to shuffle and sort."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

# A task packs its buffered rows once they reach this size in memory.
MAX_BUFFER_BYTES = 32 << 20


def pack_rows(
    df: DataFrame, keys: Sequence[str], by_dictionary: bool = False
) -> DataFrame:
    """Batch rows by their integer ``keys`` and serialize the other columns as Parquet.

    Returns the ``keys`` and a binary ``parcel`` column. ``by_dictionary`` enables dictionary
    encoding, which helps when values repeat, as they do in rounded vectors.
    """

    def pack_table(table: pa.Table) -> pa.RecordBatch:
        order = pc.sort_indices(table, [(key, "ascending") for key in keys])
        key_table = table.select(keys).take(order)
        value_table = table.drop_columns(keys).take(order)
        key_changed = np.any(
            [np.diff(column.to_numpy()) != 0 for column in key_table.columns], axis=0
        )
        starts = np.flatnonzero(np.r_[True, key_changed])
        payloads = []
        for start, end in zip(starts, [*starts[1:], len(value_table)]):
            sink = pa.BufferOutputStream()
            options = {"use_dictionary": by_dictionary, "write_statistics": False}
            pq.write_table(value_table[start:end], sink, compression="zstd", **options)
            payloads.append(sink.getvalue().to_pybytes())
        key_columns = {
            key: key_table[key].take(starts).combine_chunks() for key in keys
        }
        return pa.record_batch({**key_columns, "parcel": payloads})

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(pack_table, _coalesce_batches(batches))

    fields = [*(df.schema[key] for key in keys), StructField("parcel", BinaryType())]
    return df.mapInArrow(pack_partition, StructType(fields))


def unpack_rows(payload: pa.BinaryScalar) -> Iterator[pa.RecordBatch]:
    """Deserialize one ``pack_rows`` payload into record batches."""
    return pq.ParquetFile(pa.BufferReader(payload.as_buffer())).iter_batches(
        use_threads=False
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= MAX_BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
