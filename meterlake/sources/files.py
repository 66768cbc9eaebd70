"""File utilities for any storage accessible to Spark, built on the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match a glob pattern."""
        matches = self._system.globStatus((self / pattern)._path)
        return sorted(match.getPath().toString() for match in matches or ())

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_into(self, target_dir: "Location") -> None:
        self._system.mkdirs(target_dir._path)
        if not self._system.rename(
            self._path, (target_dir / self._path.getName())._path
        ):
            raise OSError(f"could not move {self.path} into {target_dir.path}")


def files_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when a file under the paths is added, removed or modified."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(paths))
    )
    count, digest = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{count}:{digest}"
