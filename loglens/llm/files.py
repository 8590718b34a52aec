"""Plain files in a folder that all executors share."""

from __future__ import annotations

import re

from pyarrow import fs


def shared_folder(uri: str) -> fs.SubTreeFileSystem:
    """The folder named by a path or URI (local, HDFS or object store), made if missing."""
    local = re.sub(r"^file:/+", "/", uri)
    store, path = (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(uri)
    store.create_dir(path, recursive=True)
    return fs.SubTreeFileSystem(path, store)
