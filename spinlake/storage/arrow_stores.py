"""PyArrow file system helpers that let Python tasks open files directly by URI."""

import re

import pyarrow as pa
from pyarrow import fs


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and path, mapping Hadoop's `s3a` and `s3n` to `s3`."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def is_reachable(uri: str) -> bool:
    """Check whether Arrow has a connector and credentials for a URI, which need not exist yet."""
    try:
        filesystem, path = resolve_uri(uri)
        filesystem.get_file_info(path)
    except (pa.ArrowException, OSError):
        return False
    return True
