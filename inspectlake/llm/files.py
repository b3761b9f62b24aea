"""Open files in the folder that all executors share, whatever store it is in."""

from __future__ import annotations

import posixpath

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it; ``file:`` addresses and plain paths are local or mounted folders."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def open_output(path: str):
    system, inner = locate(path)
    system.create_dir(posixpath.dirname(inner), recursive=True)
    return system.open_output_stream(inner)


def open_input(path: str):
    system, inner = locate(path)
    return system.open_input_file(inner)
