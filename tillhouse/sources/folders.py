"""Directory operations on the Hadoop file system configured for Spark."""

from __future__ import annotations

import json
import re
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_RETRY_INTERVAL_SECONDS = 0.5


class AlreadyRunningError(RuntimeError):
    """Raised when another run holds a required lock."""


class Folder:
    """File system operations that jobs need beyond reading and writing DataFrames.

    Methods only delete files and directories created by the same call.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path_class(self.path)
        self._files = self._location.getFileSystem(self._settings)

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def file_size(self, name: str) -> int | None:
        """Return the file size in bytes, or None for a directory."""
        status = self._files.getFileStatus(self._at(name))
        return status.getLen() if status.isFile() else None

    def row_groups(self, name: str) -> int:
        """Return a Parquet file's row group count, which limits its read parallelism."""
        input_file = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(
            reader.open(input_file.fromPath(self._at(name), self._settings))
        ) as file:
            return file.getRowGroups().size()

    def numbers(self, key: str) -> list[int]:
        """List the integer partition values of `<key>=N` entries in ascending order."""
        statuses = self._files.globStatus(self._at(f"{key}=*"))
        # Fetch the listing as one string: a JVM call per path takes seconds for many thousands.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(map(int, re.findall(rf"/{key}=(-?\d+)[,}}]", listing)))

    def write_json(self, name: str, content: dict) -> None:
        """Write a small JSON file, failing if it already exists."""
        with closing(self._files.create(self._at(name), False)) as output_stream:
            output_stream.write(json.dumps(content).encode())

    def read_json(self, name: str) -> dict:
        with closing(self._files.open(self._at(name))) as input_stream:
            return json.loads(bytes(input_stream.readAllBytes()))

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a unique temporary subdirectory, yield its name and delete it on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._at(name))
        try:
            yield name
        finally:
            self._files.delete(self._at(name), True)

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path and rename it to `name` on success.

        Readers never see a partial write. If `name` exists by then, this fails without
        overwriting it.
        """
        with self.temporary("_writing") as staging_name:
            yield f"{self.path}/{staging_name}"
            if self.has(name):
                raise FileExistsError(f"{self.path}/{name} was written by another run")
            renamed = self._files.rename(self._at(staging_name), self._at(name))
            # If a concurrent writer wins the race, the rename fails or, on some file systems,
            # nests the staging directory inside the target.
            if not renamed or self.has(f"{name}/{staging_name}"):
                raise OSError(f"could not publish {self.path}/{name}")

    @contextmanager
    def lock(
        self, name: str, expiry_seconds: float = 300, wait: bool = False
    ) -> Iterator[None]:
        """Acquire a file lock. If it is held, block if `wait` or raise `AlreadyRunningError`.

        A heartbeat thread refreshes the lock file's modification time. A file not refreshed for
        `expiry_seconds` is a stale lock from a killed run; it is left in place and the next lock
        number is used.
        """
        lock_number = 0
        while not self._files.createNewFile(
            lock_path := self._at(f"_locks/{name}-{lock_number}")
        ):
            # The lock may have been released since the create attempt.
            for status in self._files.globStatus(lock_path) or ():
                if time.time() - status.getModificationTime() / 1000 >= expiry_seconds:
                    lock_number += 1
                elif wait:
                    time.sleep(_RETRY_INTERVAL_SECONDS)
                else:
                    raise AlreadyRunningError(
                        f"another run holds {lock_path.toString()}"
                    )

        released = threading.Event()

        def refresh_lock() -> None:
            while not released.wait(expiry_seconds / 5):
                self._files.setTimes(lock_path, int(time.time() * 1000), -1)

        heartbeat = threading.Thread(target=refresh_lock, daemon=True)
        heartbeat.start()
        try:
            yield
        finally:
            released.set()
            heartbeat.join()
            self._files.delete(lock_path, False)

    def _at(self, name: str):
        return self._path_class(self._location, name)
