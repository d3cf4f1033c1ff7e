"""File system access from Python tasks, where the JVM gateway is unavailable."""

from __future__ import annotations

from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem


def open_filesystem(hadoop_uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified Hadoop URI."""
    scheme, _, rest = hadoop_uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), rest
    scheme = "s3" if scheme == "s3a" else scheme
    return FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")
