"""Binary files in the cluster's shared folder, written and read by tasks."""

from __future__ import annotations

import json
import os
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs


def place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a URI or an absolute local path."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{os.path.abspath(path)}")


def write_file(folder: str, label: str, parts: list[bytes | memoryview]) -> str:
    """Write ``parts`` as one new file and return its path.

    Each attempt of a task writes a file of its own; only the path that a successful task
    returns is ever read.
    """
    system, inner = place(folder)
    system.create_dir(inner, recursive=True)
    name = f"{label}-{uuid.uuid4().hex}"
    with system.open_output_stream(f"{inner}/{name}", compression=None) as out:
        for part in parts:
            out.write(part)
    return f"{folder.rstrip('/')}/{name}"


def open_file(path: str) -> pa.NativeFile:
    """A file of the shared folder, open for reading at any place."""
    system, inner = place(path)
    return system.open_input_file(inner)


def map_file(path: str) -> np.ndarray:
    """A file's bytes, mapped into memory; a file of a remote store is read into it."""
    system, inner = place(path)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(inner, np.uint8, "r")
    with system.open_input_file(inner) as source:
        return np.frombuffer(source.read_buffer(), np.uint8)


def write_arrays(folder: str, label: str, arrays: dict[str, np.ndarray]) -> str:
    """Write named one-dimensional arrays as one file that ``map_arrays`` can map."""
    layout, at = {}, 0
    for name, array in arrays.items():
        layout[name] = [array.dtype.str, at, len(array)]
        at += -(-array.nbytes // 8) * 8
    head = json.dumps(layout).encode()
    head += b" " * (-(len(head) + 8) % 8)
    parts = [len(head).to_bytes(8, "little"), head]
    for array in arrays.values():
        parts += [array.tobytes(), bytes(-array.nbytes % 8)]
    return write_file(folder, label, parts)


def map_arrays(path: str) -> dict[str, np.ndarray]:
    data = map_file(path)
    start = 8 + int.from_bytes(data[:8].tobytes(), "little")
    layout = json.loads(data[8:start].tobytes())
    return {name: data[start + at : start + at + np.dtype(kind).itemsize * size].view(kind) for name, (kind, at, size) in layout.items()}
