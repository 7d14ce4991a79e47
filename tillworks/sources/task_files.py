"""Executor-side file I/O on any file system that PyArrow supports: a local mount, HDFS, S3 or GCS.

Paths must be fully qualified; see :func:`tillworks.sources.filesystem.qualify_path`. This module imports nothing
from the package, so it can be pickled by value and shipped to the executors with the job.
"""

import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 1024 * 1024


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file, then rename it, so concurrent task attempts never interleave their output.

    A failed attempt deletes its own temporary file.
    """
    filesystem, fs_path = _resolve_filesystem(path)
    parent_dir, _, name = fs_path.rpartition("/")
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            yield stream
        filesystem.move(temp_path, fs_path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def open_file(path: str) -> pa.NativeFile:
    """Open a file as a raw byte stream, without decompression."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_stream(
        fs_path, compression=None, buffer_size=_BUFFER_BYTES
    )


def move_files(source: str, target: str) -> None:
    """Move files between directories one at a time, as object stores require. A retry moves the remaining files."""
    filesystem, source_dir = _resolve_filesystem(source)
    _, target_dir = _resolve_filesystem(target)
    filesystem.create_dir(target_dir)
    for file_info in filesystem.get_file_info(
        fs.FileSelector(source_dir, allow_not_found=True)
    ):
        filesystem.move(file_info.path, f"{target_dir}/{file_info.base_name}")


def file_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rpartition("/")[2]


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    # Hadoop paths are not URI-encoded, so only the scheme and authority are parsed.
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    root_uri = "{0.scheme}://{0.netloc}".format(urlsplit(path))
    filesystem, base_path = fs.FileSystem.from_uri(
        root_uri.replace("s3a://", "s3://") + "/"
    )
    return filesystem, base_path.rstrip("/") + path[len(root_uri) :]
