"""Files in the shared folder written and read by tasks, through Arrow's file systems (file, hdfs, s3, gs).

A task writes under a fresh name and returns the name in its rows; only names that arrive in the
committed manifest count, so a repeated or lost task leaves at most an unnamed file.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_new(folder: str, suffix: str):
    """Create a new file below ``folder``; returns its URI and an output stream."""
    system, path = fs.FileSystem.from_uri(folder)
    name = f"{uuid.uuid4().hex}{suffix}"
    system.create_dir(path, recursive=True)
    return f"{folder.rstrip('/')}/{name}", system.open_output_stream(f"{path.rstrip('/')}/{name}", buffer_size=1 << 20)


def open_existing(uri: str):
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_stream(path, buffer_size=1 << 20)


def open_at_random(uri: str):
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


def as_uri(folder: str) -> str:
    """The folder with a scheme: a bare path is a path of the local or mounted file system."""
    return folder if ":/" in folder else f"file://{folder}"
