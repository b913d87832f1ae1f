"""File operations on any Spark-supported file system, using Hadoop's FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for file operations that the DataFrame reader and writer do not provide."""

    def __init__(self, spark: SparkSession) -> None:
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def resolve(self, path: str):
        """Return the Hadoop file system and the fully qualified path for ``path``."""
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._settings)
        return fs, fs.makeQualified(hadoop_path)

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self.resolve(path)
        return fs.isFile(hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a Hadoop glob pattern, sorted by name."""
        fs, glob_path = self.resolve(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(glob_path) or []
        )

    def sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file that matches a Hadoop glob pattern."""
        fs, glob_path = self.resolve(pattern)
        return [status.getLen() for status in fs.globStatus(glob_path) or []]

    def has_folder(self, pattern: str) -> bool:
        """Return whether any directory matches a Hadoop glob pattern."""
        fs, glob_path = self.resolve(pattern)
        return any(status.isDirectory() for status in fs.globStatus(glob_path) or [])

    def require_apart(self, source: str, target: str) -> None:
        """Raise ``ValueError`` if the paths are equal or nested, since writing the target would corrupt the source."""
        source_uri, target_uri = (
            self.resolve(path)[1].toString().rstrip("/") + "/"
            for path in (source, target)
        )
        if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
            raise ValueError(f"the output {target} overlaps the input {source}")

    def require_only(self, directory: str, pattern: str) -> None:
        """Raise ``ValueError`` unless all non-hidden entries match ``pattern``, to avoid overwriting unrelated data."""
        fs, visible_glob = self.resolve(f"{directory}/[!_.]*")
        expected_glob = self.resolve(f"{directory}/{pattern}")[1]
        if len(fs.globStatus(visible_glob) or []) > len(
            fs.globStatus(expected_glob) or []
        ):
            raise ValueError(
                f"{directory} holds something other than an earlier output, so it is not replaced"
            )

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self.resolve(path)
        fs.mkdirs(hadoop_path)

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        fs, hadoop_path = self.resolve(path)
        fs.createNewFile(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory to a path that does not exist yet."""
        fs, source_path = self.resolve(source)
        if not fs.rename(source_path, self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def swap_in(self, target: str, write_fn: Callable[[str], None]) -> None:
        """Write to a staging directory with ``write_fn``, then rename it to ``target``.

        A failed write leaves the existing output intact. On success, the previous output is kept as a backup
        next to the target, named ``_replaced-<name>-<random>``.
        """
        parent, _, name = self.resolve(target)[1].toString().rpartition("/")
        staging_dir = ScratchDir(self, parent, f"_incomplete-{name}")
        staging_dir.fill(write_fn)
        if self.exists(target):
            self.move(target, f"{parent}/_replaced-{name}-{uuid.uuid4().hex[:12]}")
        self.move(staging_dir.path, f"{parent}/{name}")

    def join(
        self, part_files: Iterable[str], target: str, header: str, footer: str
    ) -> None:
        """Concatenate ``header``, the part files and ``footer`` into one file, in constant memory."""
        fs, target_path = self.resolve(target)
        output_stream = fs.create(target_path, True)
        try:
            output_stream.write(header.encode())
            for part_file in part_files:
                part_fs, part_path = self.resolve(part_file)
                input_stream = part_fs.open(part_path)
                try:
                    self._hadoop.io.IOUtils.copyBytes(
                        input_stream, output_stream, self._settings, False
                    )
                finally:
                    input_stream.close()
            output_stream.write(footer.encode())
        finally:
            output_stream.close()


class ScratchDir:
    """A new, uniquely named directory for intermediate files. Only scratch directories can be deleted."""

    def __init__(self, fs_client: FileSystemClient, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"
        self._system, self._location = fs_client.resolve(self.path)

    def fill(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` to create the directory, deleting any partial output on failure."""
        try:
            write_fn(self.path)
        except Exception:
            self.discard()
            raise

    def discard(self) -> None:
        self._system.delete(self._location, True)
