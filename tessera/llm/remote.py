"""Opening raw files in shared storage from tasks."""

from __future__ import annotations

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a local path or a URI such as ``hdfs://`` or ``s3://``."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1)) if ":/" in uri else (fs.LocalFileSystem(), uri)


def create(uri: str) -> fs.FileSystem:
    """An output stream to a new file; missing folders are made."""
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_at(uri: str):
    """A seekable input file."""
    system, path = locate(uri)
    return system.open_input_file(path)
