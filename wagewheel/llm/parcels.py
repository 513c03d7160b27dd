"""Batch small records into one row per sender and receiver to reduce shuffle overhead."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wagewheel.llm.arrays import run_starts

MESSAGE_SCHEMA = "receiver int, sender int, kind int, records binary"


def pack_messages(
    kind: int, sender: int, receivers: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Serialise fixed-size records into one message per distinct receiver."""
    order = np.argsort(receivers, kind="stable")
    starts = run_starts(receivers[order])
    offsets = (np.append(starts, len(order)) * records.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.take(order).tobytes())]
    payloads = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return pa.table(
        {
            "receiver": receivers[order[starts]].astype(np.int32),
            "sender": np.full(len(starts), sender, np.int32),
            "kind": np.full(len(starts), kind, np.int32),
            "records": payloads.cast(pa.binary()),
        }
    )


def unpack_messages(
    messages: pa.Table, kind: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise messages of the given kind into parallel arrays of senders and records."""
    messages = messages.filter(pc.equal(messages["kind"], kind))
    record_counts = pc.binary_length(messages["records"]).to_numpy() // dtype.itemsize
    records = np.frombuffer(b"".join(messages["records"].to_pylist()), dtype)
    return np.repeat(messages["sender"].to_numpy(), record_counts), records
