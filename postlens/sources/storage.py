"""Utilities for small files and directories on any Hadoop-compatible file system Spark uses."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from postlens.session import make_temp_path

_PACKAGE_DIR = Path(__file__).parents[1]
_SHIP_PACKAGE_LOCK = Lock()


class Storage:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not cover."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        self._settings = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self, directory: str) -> list[str]:
        """List a directory's non-hidden entries, sorted; return an empty list if it is missing."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        entries = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in entries if not name.startswith((".", "_")))

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def create(self, path: str, content: str | bytes) -> None:
        """Atomically create a file. The file must not already exist."""
        staging_path = _make_staging_path(path)
        with self._new_file(staging_path) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        self.move(staging_path, path)

    def claim(self, directory: str, fingerprint: str) -> None:
        """Bind a checkpoint directory to an input fingerprint; raise if it has a different one."""
        fingerprint_path = f"{directory}/input_fingerprint"
        if not self.exists(fingerprint_path):
            self.create(fingerprint_path, fingerprint)
        elif self.read_text(fingerprint_path) != fingerprint:
            raise ValueError(
                f"{directory} holds the progress of another input; choose a new folder"
            )

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        fs, source_path = self._locate(source)
        _, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            raise OSError(f"Could not move {source} to {target}")

    def join_files(self, sources: Iterable[str], target: str) -> None:
        """Concatenate the source files and atomically replace `target` with the result."""
        staging_path = _make_staging_path(target)
        with self._new_file(staging_path) as output_stream:
            for fs, hadoop_path in map(self._locate, sources):
                with closing(fs.open(hadoop_path)) as input_stream:
                    input_stream.transferTo(output_stream)
        (fs, source_path), (_, target_path) = self._locate(staging_path), self._locate(
            target
        )
        # Some file systems only overwrite on rename when given the OVERWRITE option explicitly.
        if not fs.rename(source_path, target_path):
            rename_enum = self._hadoop.fs.Options.Rename
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context = self._hadoop.fs.FileContext.getFileContext(
                fs.getUri(), self._settings
            )
            file_context.rename(source_path, target_path, options)

    @contextmanager
    def scratch_folder(self, purpose: str) -> Iterator[str]:
        """Create a temporary directory in shared storage and delete it on exit."""
        temp_dir = make_temp_path(self._spark, purpose)
        fs, hadoop_path = self._locate(temp_dir)
        fs.mkdirs(hadoop_path)
        try:
            yield temp_dir
        finally:
            fs.delete(hadoop_path, True)

    def _new_file(self, path: str) -> closing:
        fs, hadoop_path = self._locate(path)
        return closing(fs.create(hadoop_path, False))

    def _locate(self, path: str):
        hadoop_path = self._hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


def ship_package(spark: SparkSession) -> None:
    """Ship postlens to the executors, unless it was loaded from an archive they already have."""
    sc = spark.sparkContext
    archive_name = f"{_PACKAGE_DIR.name}-sources.zip"
    with _SHIP_PACKAGE_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            file.endswith(archive_name) for file in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        path = f"{make_temp_path(spark, 'code')}/{archive_name}"
        Storage(spark).create(path, buffer.getvalue())
        sc.addPyFile(path)


def _make_staging_path(path: str) -> str:
    directory, _, name = path.rpartition("/")
    return f"{directory}/_{name}-{uuid.uuid4().hex}"
