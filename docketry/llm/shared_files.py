"""Reading and writing binary files in the session's shared folder from inside tasks."""

from __future__ import annotations

import mmap
import uuid

import numpy as np
from pyarrow import fs


def attempt_name(prefix: str, suffix: str) -> str:
    """A file name that no other attempt of the same task takes.

    A task that is run again after an executor is lost, or speculatively, writes
    files of its own; only those named in its committed result are ever read.
    """
    return f"{prefix}-{uuid.uuid4().hex}{suffix}"


def open_output(folder: str, name: str):
    """A stream to a new file in ``folder``, a path or URI that every executor reaches."""
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    return files.open_output_stream(f"{path}/{name}", compression=None)  # else ".gz" names are compressed again


def map_file(folder: str, name: str) -> bytes | mmap.mmap:
    """The bytes of a file: memory-mapped where the folder is mounted, else read."""
    files, path = fs.FileSystem.from_uri(folder)
    if isinstance(files, fs.LocalFileSystem):
        with open(f"{path}/{name}", "rb") as file:
            file.seek(0, 2)
            return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ) if file.tell() else b""
    with files.open_input_file(f"{path}/{name}") as file:
        return file.read()


def map_array(folder: str, name: str, dtype: str) -> np.ndarray:
    return np.frombuffer(map_file(folder, name), dtype)
