"""Small-file I/O and directory listings on any storage accessible to the Spark session."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for a location, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())
        self._gateway = sc._gateway

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def full_name(self, path: str) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def names_in(self, directory: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]

    def volume(self, path: str) -> tuple[int, int]:
        """Return the recursive file count and total bytes of a path, or zeros if it is missing."""
        if not self.exists(path):
            return 0, 0
        summary = self._system.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a file as UTF-8, overwriting any existing file."""
        self.write_bytes(path, text.encode("utf-8"))

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write ``content`` to a file, overwriting any existing file."""
        stream = self._system.create(self._path(path))
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory to ``target``, which must not already exist."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")

    def replace(self, source: str, target: str) -> None:
        """Rename a fully written file over ``target``, so that readers never see a partial file."""
        hadoop_fs = self._gateway.jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        file_context.rename(self._path(source), self._path(target), options)
