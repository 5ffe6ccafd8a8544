"""Executor-side file access through Arrow: local and mounted disks, HDFS, S3, GCS and Azure.

Paths must be fully qualified and unescaped, as returned by ``storage.qualify_path``.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType

# Marker, metadata and temporary files that writers create alongside their data.
_MARKER_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_metadata|_common_metadata|_(started|committed)_\d+"
    r"|_draft-[0-9a-f]+|\.spark-staging-.*|\..*\.crc|.*\._COPYING_|.*_\$folder\$",
    re.DOTALL,
)


@cache
def _get_filesystem(scheme: str, authority: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{authority}/")


def resolve_path(path: str) -> tuple[FileSystem, str]:
    """Return the file system for ``path`` and the path within that file system."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?s)([\w+.-]+):(?://([^/]*))?(.*)", path
    ).groups("")
    file_system, root = _get_filesystem(scheme, authority)
    return file_system, root.rstrip("/") + uri_path


def list_entries(path: str) -> Iterator[dict]:
    """Yield ``path``, ``length``, ``modified_at`` and ``is_folder`` for each direct child.

    If ``path`` is a file, yield only that file. Only names matching ``_MARKER_PATTERN`` are
    excluded from folder listings.
    """
    file_system, location = resolve_path(path)
    entries = {path: file_system.get_file_info(location)}
    if not entries[path].is_file:
        children = file_system.get_file_info(
            FileSelector(location, allow_not_found=True)
        )
        data_entries = (
            info for info in children if not _MARKER_PATTERN.fullmatch(info.base_name)
        )
        entries = {posixpath.join(path, info.base_name): info for info in data_entries}
    for entry_path, info in entries.items():
        is_folder = info.type == FileType.Directory
        yield {
            "path": entry_path,
            "length": info.size or 0,
            "modified_at": info.mtime,
            "is_folder": is_folder,
        }


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading without decompression, regardless of its extension."""
    file_system, location = resolve_path(path)
    return file_system.open_input_file(location)


def read_file_if_exists(path: str) -> bytes | None:
    """Read an entire file, or return None if it was deleted after being listed."""
    try:
        with open_file(path) as stream:
            return stream.read()
    except FileNotFoundError:
        return None


def write_file(folder: str, name: str, chunks: Iterable) -> str:
    """Write ``<folder>/<name>`` via a temporary file and rename, so task retries are safe."""
    if {"", ".."} & set(name.split("/")):
        raise ValueError(f"A file name must stay inside its folder: {name!r}")
    file_system, target = resolve_path(f"{folder}/{name}")
    temp_path = f"{posixpath.dirname(target)}/_draft-{uuid.uuid4().hex}"
    file_system.create_dir(posixpath.dirname(target))
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
    file_system.move(temp_path, target)
    return f"{folder}/{name}"
