"""Access shared storage from Python workers, where Spark's Hadoop FileSystem API is unavailable."""

import re

from pyarrow import fs

from casemill.session import register_module_by_value

register_module_by_value(__name__)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a URI from :meth:`Folder.uri`. Local files are memory-mapped."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
