"""Encode file names derived from input data so that they are safe to store.

Most names are stored unchanged. Names that a file system would reject, or that look like
auxiliary files, are percent-encoded and prefixed. Names that are too long are replaced by their
hash, and the original name is written to a sidecar file.
"""

from __future__ import annotations

import hashlib
import re
from urllib.parse import quote_plus, unquote_plus

from pyarrow.fs import FileSystem

# Hadoop's suffix for a file that is still being written.
IN_PROGRESS_SUFFIX = "._COPYING_"

# Directory for job output that is not yet, or no longer, published.
UNPUBLISHED_FOLDER = "_faultlog_unpublished"

_ENCODED, _SHORTENED, _FULL_NAME = "%%", "%%#", ".name"
_MAX_NAME_BYTES = 240

# Matches Hadoop checksum files, in-progress files, and sidecar files for hashed names.
_AUXILIARY_FILE_PATTERN = re.compile(
    rf"\..+\.crc|.*{re.escape(IN_PROGRESS_SUFFIX)}|{_SHORTENED}\w+{re.escape(_FULL_NAME)}",
    re.DOTALL,
)
_UNSAFE_NAME_PATTERN = re.compile(rf"\A(\.{{0,2}}\Z|{_ENCODED})|[/:\x00-\x1f]")


def is_data_file(relative_path: str) -> bool:
    """Return whether the file is published and is not an auxiliary file."""
    *parent_dirs, name = relative_path.split("/")
    return (
        UNPUBLISHED_FOLDER not in parent_dirs
        and not _AUXILIARY_FILE_PATTERN.fullmatch(name)
    )


def reserve_path(filesystem: FileSystem, directory: str, name: str) -> str:
    """Return a safe path for ``name`` in ``directory``, reversible by ``resolve_original_name``."""
    stored_name = name
    if _UNSAFE_NAME_PATTERN.search(name) or _AUXILIARY_FILE_PATTERN.fullmatch(name):
        stored_name = _ENCODED + quote_plus(name).replace("_", "%5F")
    if len(stored_name.encode()) > _MAX_NAME_BYTES:
        stored_name = _SHORTENED + hashlib.sha256(name.encode()).hexdigest()
        with filesystem.open_output_stream(
            f"{directory}/{stored_name}{_FULL_NAME}"
        ) as stream:
            stream.write(name.encode())
    return f"{directory}/{stored_name}"


def resolve_original_name(filesystem: FileSystem, path: str) -> str:
    """Return the original name of the file stored at ``path``."""
    stored_name = path.rpartition("/")[2]
    if re.fullmatch(f"{_SHORTENED}[0-9a-f]{{64}}", stored_name):
        with filesystem.open_input_stream(path + _FULL_NAME) as stream:
            return stream.read().decode()
    return (
        unquote_plus(stored_name.removeprefix(_ENCODED))
        if stored_name.startswith(_ENCODED)
        else stored_name
    )
