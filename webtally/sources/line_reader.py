"""Read lines from byte ranges within a task. Spark's text source supports neither offsets nor in-progress files.

Each line belongs to the range it starts in, so adjacent ranges never duplicate or drop lines. A line whose LF is not
within the listed `file_bytes` is deferred to a later pass, even if the file has grown since it was listed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

SCHEMA = "file_path string, byte_offset bigint, line_bytes bigint, line_text string"
LOOK_AHEAD_BYTES = 1 << 16


def read_chunks(
    filesystem: FileSystem, root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
        with filesystem.open_input_file(f"{root}/{chunk['file_path']}") as file:
            base_offset, data = _read_complete_lines(
                file, chunk["start_byte"], chunk["end_byte"], chunk["file_bytes"]
            )
        line_ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
        sizes = np.diff(line_ends, prepend=0)
        lines = data.decode(errors="replace").replace("\r\n", "\n").split("\n")[:-1]
        if lines:
            paths = pa.repeat(chunk["file_path"], len(lines))
            yield pa.record_batch(
                {
                    "file_path": paths,
                    "byte_offset": base_offset + line_ends - sizes,
                    "line_bytes": sizes,
                    "line_text": lines,
                }
            )


def _read_complete_lines(
    file: pa.NativeFile, start: int, end: int, file_bytes: int
) -> tuple[int, bytes]:
    """Return the offset of the range's first line and the bytes of all complete lines that start in the range."""
    # Read the preceding byte to detect whether the range starts on a line boundary.
    data = (
        file.read_at(end - start + 1, start - 1)
        if start
        else b"\n" + file.read_at(end, 0)
    )
    skipped, _, data = data.partition(b"\n")
    base_offset = start + len(skipped)
    buffers = [data]
    while buffers[-1] and not buffers[-1].endswith(b"\n") and end < file_bytes:
        remainder, line_feed, _ = file.read_at(
            min(LOOK_AHEAD_BYTES, file_bytes - end), end
        ).partition(b"\n")
        buffers.append(remainder + line_feed)
        end += len(remainder)
    data = b"".join(buffers)
    return base_offset, data[: data.rfind(b"\n") + 1]
