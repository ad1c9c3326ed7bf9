"""File system utilities for any storage that Spark can access, using the Hadoop FileSystem API."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession

# Not every file system replaces files atomically, so new content is staged under this suffix.
_COMPLETE_MARKER = ".complete"


class IncompleteWriteError(RuntimeError):
    """Raised when data cannot be read because the job writing it has not finished."""


def resolve_uri(uri: str) -> str:
    """Normalize a URI for Spark by replacing `s3://` with `s3a://`."""
    uri = str(uri)
    return "s3a://" + uri.removeprefix("s3://") if uri.startswith("s3://") else uri


def join_uri(base_uri: str, *parts: str) -> str:
    """Append path segments to a base URI."""
    return "/".join([str(base_uri).rstrip("/"), *parts])


def require_source_outside_output(
    spark: SparkSession, source_uri: str, output_uri: str
) -> None:
    """Raise if the source is inside the output directory, where an overwrite could delete it."""
    source, output = (
        join_uri(Location(spark, uri).uri, "") for uri in (source_uri, output_uri)
    )
    if source.startswith(output):
        raise ValueError(f"The source {source_uri} lies inside the output {output_uri}")


class Location:
    """A file or directory accessed through the JVM gateway."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._class("org.apache.hadoop.fs.Path")(resolve_uri(uri))
        self._storage = self._path.getFileSystem(self._settings)

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI."""
        return self._storage.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def total_bytes(self) -> int:
        """Return the total size of the files under this path or glob, or 0 if there are none."""
        matches = self._storage.globStatus(self._path) or []
        return sum(
            self._storage.getContentSummary(entry.getPath()).getLength()
            for entry in matches
        )

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file, or an empty string if it does not exist."""
        for path in (self._path, self._path.suffix(_COMPLETE_MARKER)):
            if self._storage.exists(path):
                with closing(self._unchecked_storage.open(path)) as stream:
                    return stream.readAllBytes().decode()
        return ""

    def write_text(self, text: str) -> None:
        """Overwrite a small file so that `read_text` returns the old or new text after a crash."""
        partial_path = self._path.suffix(".partial")
        complete_path = self._path.suffix(_COMPLETE_MARKER)
        with closing(self._unchecked_storage.create(partial_path, True)) as stream:
            stream.write(text.encode())
        self._rename_over(partial_path, complete_path)
        self._rename_over(complete_path, self._path)

    def move_to(self, target: Location) -> None:
        self._storage.mkdirs(target._path.getParent())
        if not self._storage.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")

    @contextmanager
    def temporary_folder(self, keep_on_error: bool = False) -> Iterator[str]:
        """Create a hidden temporary subdirectory, yield its URI, and delete it on exit."""
        temp_dir = self._new_folder()
        skip_cleanup = keep_on_error
        try:
            yield temp_dir.toString()
            skip_cleanup = False
        finally:
            if not skip_cleanup:
                self._storage.delete(temp_dir, True)

    def session_folder(self) -> str:
        """Create a hidden subdirectory that is deleted when the application exits."""
        self._storage.deleteOnExit(temp_dir := self._new_folder())
        return temp_dir.toString()

    def _new_folder(self):
        path = self._class("org.apache.hadoop.fs.Path")(
            self.uri, f"_staged-{uuid4().hex}"
        )
        self._storage.mkdirs(path)
        return path

    @property
    def _unchecked_storage(self):
        """The raw file system, since checksum files cannot be renamed atomically with the data."""
        is_local = self._storage.getUri().getScheme() == "file"
        return self._storage.getRawFileSystem() if is_local else self._storage

    def _rename_over(self, source, target) -> None:
        if not self._unchecked_storage.rename(source, target):
            rename_enum = self._class("org.apache.hadoop.fs.Options$Rename")
            options = SparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context_cls = self._class("org.apache.hadoop.fs.FileContext")
            file_context = file_context_cls.getFileContext(
                self._storage.getUri(), self._settings
            )
            file_context.rename(source, target, options)

    def _class(self, name: str):
        return getattr(self._jvm, name)
