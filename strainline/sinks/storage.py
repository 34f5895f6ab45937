"""Filesystem access for small driver-side and per-file executor-side operations.

Spark reads and writes the data; ``pyarrow.fs`` is used only for what a
DataFrame writer cannot express: pointer files, listings of a few control
files, and per-object copy and delete when reports are routed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyarrow import fs as pafs


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """(filesystem, path) for a local path, ``file:`` URI or any pyarrow-known URI."""
    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return pafs.LocalFileSystem(), path
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), uri


def join(root: str, *parts: str) -> str:
    out = root.rstrip("/")
    for p in parts:
        out += "/" + p.strip("/")
    return out


def exists(uri: str) -> bool:
    fs, path = resolve(uri)
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def read_text(uri: str) -> str | None:
    fs, path = resolve(uri)
    if fs.get_file_info(path).type == pafs.FileType.NotFound:
        return None
    with fs.open_input_stream(path) as f:
        return f.read().decode("utf-8")


def write_text_atomic(uri: str, text: str) -> None:
    """Write a small file so readers see the old or the new content, never a mix."""
    fs, path = resolve(uri)
    parent = path.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    tmp = path + ".tmp"
    with fs.open_output_stream(tmp) as f:
        f.write(text.encode("utf-8"))
    fs.move(tmp, path)


def make_dirs(uri: str) -> None:
    fs, path = resolve(uri)
    fs.create_dir(path, recursive=True)


def move(source: str, destination: str) -> None:
    """Give a file or folder another place in the same filesystem."""
    fs, path = resolve(source)
    fs.move(path, resolve(destination)[1])


def entries(uri: str) -> Iterator[tuple[str, bool, int, int]]:
    """(name, is a folder, size, update time in microseconds) of all that lies directly in a folder.

    A local folder is read entry by entry; other filesystems answer with the
    whole folder at once.  A folder that does not exist has no entries.
    """
    fs, path = resolve(uri)
    if not isinstance(fs, pafs.LocalFileSystem):
        for info in fs.get_file_info(pafs.FileSelector(path, allow_not_found=True)):
            yield info.base_name, info.type == pafs.FileType.Directory, info.size or 0, (info.mtime_ns or 0) // 1000
        return
    if not os.path.isdir(path):
        return
    with os.scandir(path) as found:
        for entry in found:
            about = entry.stat()
            yield entry.name, entry.is_dir(), about.st_size, about.st_mtime_ns // 1000
