"""File operations using the Hadoop FileSystem API, so they work on any storage Spark can read."""

import re
import uuid
from contextlib import closing
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class DirectoryEntry:
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    is_folder: bool
    size: int
    modified_millis: int


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the filesystem scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def list_folder(spark: SparkSession, directory: str) -> list[DirectoryEntry]:
    """List a directory in natural sort order by name, skipping entries Spark treats as hidden."""
    fs, hadoop_path = get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"there is no folder {directory}")
    entries = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            metadata = (
                status.isDirectory(),
                status.getLen(),
                status.getModificationTime(),
            )
            entries.append(DirectoryEntry(name, f"{directory}/{name}", *metadata))
    return sorted(
        entries, key=lambda entry: re.sub(r"\d+", lambda m: m[0].zfill(20), entry.name)
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, target_path = get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file via a temp file and rename, so readers never see a partial write."""
    parent, separator, name = path.rpartition("/")
    temp_path = f"{parent}{separator}_{name}-{uuid.uuid4().hex}"
    fs, hadoop_path = get_filesystem_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the entire contents of a small text file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read the first `num_bytes` of a file, decompressing it if its extension matches a codec."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    codec = codec_factory.getCodec(hadoop_path)
    raw_stream = fs.open(hadoop_path)
    with closing(
        raw_stream if codec is None else codec.createInputStream(raw_stream)
    ) as stream:
        return bytes(stream.readNBytes(num_bytes))


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time, if the filesystem supports it."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.setTimes(hadoop_path, millis, -1)
