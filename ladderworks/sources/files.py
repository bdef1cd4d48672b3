"""A thin wrapper around the Hadoop FileSystem operations that the stores need."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._as_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._as_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self.has(""):
            return []
        entries = self._files.listStatus(self._as_path(self.path))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        # Fetch all paths from the JVM as one string. A Py4J call per path would slow a store as batches accumulate.
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def has(self, name: str) -> bool:
        """Return whether a path relative to the folder exists."""
        return self._files.exists(self._as_path(self / name))

    def create(self) -> None:
        """Create the folder if its path does not exist."""
        if not self.has(""):
            self._files.mkdirs(self._as_path(self.path))

    def mark(self, name: str) -> None:
        """Create an empty marker file at a path relative to the folder."""
        self._files.createNewFile(self._as_path(self / name))

    def renames_at_once(self) -> bool:
        """Return whether folder renames are known to be atomic. Object stores copy a folder file by file."""
        return self._files.getUri().getScheme() in ("file", "hdfs")

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. Both paths are relative to the folder, and the destination must not exist."""
        if self.has(new_name) or not self._files.rename(
            self._as_path(self / name), self._as_path(self / new_name)
        ):
            raise OSError(f"cannot rename {self / name} to {self / new_name}")
