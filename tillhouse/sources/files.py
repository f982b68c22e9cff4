"""Path operations and small text file I/O on any file system in the session's Hadoop configuration."""

import uuid

from pyspark.sql import SparkSession

GLOB_CHARACTERS = "\\*?[]{}"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return "".join(
        f"\\{character}" if character in GLOB_CHARACTERS else character
        for character in path
    )


class Folder:
    """File operations relative to a folder. Uses the Hadoop FileSystem API because PySpark has no file API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_of(str(path))
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.url = self._files.makeQualified(root).toString()

    def _path(self, name: str):
        return self._path_of(f"{self.url}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._path(name))

    def make(self, name: str = "") -> None:
        self._files.mkdirs(self._path(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        matches = (
            self._files.globStatus(self._path_of(f"{escape_glob(self.url)}/{pattern}"))
            or []
        )
        return [
            match.getPath().toString().removeprefix(f"{self.url}/") for match in matches
        ]

    def move(self, name: str, new_name: str) -> None:
        """Rename a file, raising if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.url}/{new_name} exists already")
        if not self._files.rename(self._path(name), self._path(new_name)):
            raise OSError(f"Could not move {name} to {new_name} in {self.url}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new text file atomically by writing to a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)


class TemporaryFolder(Folder):
    """A randomly named subfolder that is deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.make()
        self._files.deleteOnExit(self._path(""))

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete(self._path(""), True)
        self._files.cancelDeleteOnExit(self._path(""))
