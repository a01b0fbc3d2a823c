"""Pack many values into one compressed binary cell to reduce shuffle row count and size."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard


def pack_numbers(values: np.ndarray) -> bytes:
    """Compress 64-bit numbers by byte plane (byte stream split), so small values compress well."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(values.nbytes)
    planes = (
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in values.view(np.uint8).reshape(-1, 8).T
    )
    return b"".join(planes) + compressor.flush()


def unpack_numbers(cell: pa.Scalar) -> np.ndarray:
    """Decode a cell written by ``pack_numbers`` into signed 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(cell.as_buffer()), np.uint8).reshape(
        8, -1
    )
    return planes.T.flatten().view(np.int64)


def pack_deltas(keys: np.ndarray) -> bytes:
    """Delta-encode and compress ascending unsigned integers."""
    return pack_numbers(np.diff(keys, prepend=np.uint64(0)))


def unpack_deltas(cell: pa.Scalar) -> np.ndarray:
    """Decode a cell written by ``pack_deltas`` into the original unsigned integers."""
    return np.cumsum(unpack_numbers(cell).view(np.uint64))


def pack_rows(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch as a compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return zstandard.compress(sink.getvalue())


def unpack_rows(cells: Iterable[pa.Scalar]) -> pa.Table:
    """Deserialize one or more cells written by ``pack_rows`` into a single table."""
    streams = (
        pa.ipc.open_stream(zstandard.decompress(cell.as_buffer())) for cell in cells
    )
    return pa.concat_tables([stream.read_all() for stream in streams])
