"""Files that tasks write into, and read from, a folder shared by all executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyarrow import fs


def write_shared(folder: str, suffix: str, parts: Iterable[bytes]) -> str:
    """Write a new file below ``folder`` (a path or URI) and return its URI.

    Every attempt writes a name of its own. A file counts only once its name is in the
    result of the job, so what a lost or repeated task leaves behind is never read.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path, compression=None) as out:
        for part in parts:
            out.write(part)
    return uri


def open_shared(uri: str):
    """A file for random access, with ``read_at(nbytes, offset)`` and ``size()``."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)
