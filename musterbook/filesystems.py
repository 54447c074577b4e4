"""Access Hadoop paths from executor tasks, where only pyarrow filesystems are available."""

import re

import pyarrow.fs

ARROW_SCHEMES = {"file", "hdfs", "viewfs", "s3", "s3a", "s3n", "gs", "abfs", "abfss"}


def arrow_location(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to a filesystem and path, mapping s3a and s3n to pyarrow's s3 scheme."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
