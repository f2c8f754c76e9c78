"""Basic file operations on any file system that Spark is configured for."""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Object stores with this capability create a file in one request, which fails if the file exists.
_CONDITIONAL_CREATE = "fs.option.create.conditional.overwrite"


class FileSystem:
    """Wraps the Hadoop FileSystem API. Paths are Hadoop URIs, so local folders, HDFS and object stores work alike."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()

    def _open(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of ``path``."""
        filesystem, hadoop_path = self._open(path)
        return filesystem.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        filesystem, hadoop_path = self._open(path)
        return filesystem.exists(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
        filesystem, hadoop_path = self._open(folder)
        if not filesystem.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
        )

    def read_text(self, path: str) -> str:
        filesystem, hadoop_path = self._open(path)
        stream = filesystem.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically. If two writers race, one gets ``FileExistsError``."""
        filesystem, target_path = self._open(path)
        if filesystem.exists(target_path):
            raise FileExistsError(path)
        has_conditional_create = filesystem.hasPathCapability(
            target_path, _CONDITIONAL_CREATE
        )
        write_path = (
            target_path
            if has_conditional_create
            else self._path(
                target_path.getParent(), f"_{target_path.getName()}.{uuid.uuid4().hex}"
            )
        )
        try:
            stream = (
                filesystem.createFile(write_path)
                .recursive()
                .overwrite(False)
                .opt(_CONDITIONAL_CREATE, has_conditional_create)
                .build()
            )
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            if not has_conditional_create and not filesystem.rename(
                write_path, target_path
            ):
                raise OSError(f"could not publish {path}")
        except (OSError, Py4JJavaError) as error:
            if filesystem.exists(target_path):
                raise FileExistsError(path) from error
            raise

    def remove(self, path: str) -> None:
        filesystem, hadoop_path = self._open(path)
        filesystem.delete(hadoop_path, True)
