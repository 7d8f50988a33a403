"""Files that tasks write and read themselves in the shared storage of a cluster."""

from __future__ import annotations

from pyarrow.fs import FileSystem

#: Names that Hadoop gives to stores which Arrow knows under another one.
SCHEMES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "file:///dbfs/"}


def shared_files(folder: str) -> tuple[FileSystem, str]:
    """The file system that holds ``folder``, a path or address as Spark takes it, and the path there."""
    for name, other in SCHEMES.items():
        if folder.startswith(name):
            folder = other + folder.removeprefix(name).lstrip("/")
    return FileSystem.from_uri(folder)
