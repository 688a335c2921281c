"""Files that tasks write to and read from shared storage themselves."""

from __future__ import annotations

import re

import numpy as np
from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI as Spark writes it, or of a plain path."""
    uri = re.sub(r"^file:/(?!/)", "file:///", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def write_flat_array(uri: str, values: np.ndarray) -> None:
    """Write an array as a flat file, in a folder that is made if needed."""
    store, path = open_store(uri)
    store.create_dir(path.rpartition("/")[0])
    with store.open_output_stream(path) as file:
        file.write(np.ascontiguousarray(values).data)


def flat_array(uri: str, dtype: str) -> np.ndarray:
    """A flat file as an array: memory-mapped where the storage is a mounted
    file system, so only touched pages are read; read whole elsewhere."""
    store, path = open_store(uri)
    if store.get_file_info(path).size == 0:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)
