"""PyArrow file access for Python workers, which cannot use the Hadoop FileSystem API."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow import fs

_URI_PATTERN = re.compile(
    r"([a-z][a-z\d+.-]*):(?://([^/]*))?(.*)", re.IGNORECASE | re.DOTALL
)
# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def open_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or an unescaped Hadoop-style URI to an Arrow file system and path.

    Arrow supports mounted directories, HDFS and the common object stores. It reads credentials from
    the process environment, not from the Spark session.
    """
    scheme, host, path = (
        uri_match.groups("")
        if (uri_match := _URI_PATTERN.match(location))
        else ("", "", location)
    )
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path.rstrip("/") or "/"
    escaped_path = quote(path.rstrip("/"))
    return fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}://{host}{escaped_path}"
    )
