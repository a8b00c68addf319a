"""Files that executors write and read themselves, in the folder all of them share."""

from __future__ import annotations

import numpy as np
from pyarrow import fs


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI such as hdfs:, s3: or file:, and the path there."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def make_folder(uri: str) -> None:
    where, path = opened(uri)
    where.create_dir(path, recursive=True)


def mapped(uri: str, dtype: np.dtype) -> np.ndarray:
    """A file's numbers: memory-mapped where the shared folder is mounted, else read through its store."""
    where, path = opened(uri)
    if where.get_file_info(path).size == 0:
        return np.zeros(0, dtype)
    if isinstance(where, fs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with where.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype)
