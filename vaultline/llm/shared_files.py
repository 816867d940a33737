"""Files of their own format that tasks write to, and read from, a folder all executors share."""

from __future__ import annotations

import os
import tempfile
import uuid

import pyarrow as pa
from pyarrow import fs


def locate(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or a plain path."""
    if "://" in folder or folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file://") else folder)
    return fs.LocalFileSystem(), os.path.abspath(folder)


def new_file(folder: str, kind: str) -> tuple[fs.FileSystem, str]:
    """A fresh file name; a task that runs twice leaves two files, and the one whose rows count is the one named."""
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    return system, f"{path}/{kind}-{uuid.uuid4().hex}"


def write_file(folder: str, kind: str, *parts: bytes) -> str:
    """Write a new file and return its path within the folder's file system."""
    system, path = new_file(folder, kind)
    with system.open_output_stream(path, compression=None) as out:
        for part in parts:
            out.write(part)
    return path


def memory_mapped(folder: str, path: str) -> memoryview:
    """The bytes of a file, mapped and not read; one on a remote store is copied to an unnamed local file first."""
    system, _ = locate(folder)
    if isinstance(system, fs.LocalFileSystem):
        return memoryview(pa.memory_map(path).read_buffer())
    with tempfile.NamedTemporaryFile() as copy, system.open_input_stream(path, compression=None) as data:
        while block := data.read(1 << 22):
            copy.write(block)
        copy.flush()
        return memoryview(pa.memory_map(copy.name).read_buffer())
