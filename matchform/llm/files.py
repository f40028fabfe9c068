"""Files that tasks write and read themselves, in any file system that Arrow knows."""

from __future__ import annotations

from pyarrow import NativeFile, fs


def create(path: str) -> NativeFile:
    """A new file for writing; ``path`` is a plain path or a URI."""
    system, name = fs.FileSystem.from_uri(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return system.open_output_stream(name, compression=None)


def open_random(path: str) -> NativeFile:
    """A file for reading at any place."""
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_file(name)
