"""Resolve Hadoop URIs so that files can be accessed from within Spark tasks."""

import re

from pyarrow import fs


def to_local_path(uri: str) -> str | None:
    """Return the local path for a `file:` URI, or None for any other scheme."""
    return re.sub("^file:/+", "/", uri) if uri.startswith("file:") else None


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a locally mounted, HDFS, S3, GCS or Azure location."""
    if path := to_local_path(uri):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
