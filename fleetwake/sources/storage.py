"""File system utilities for the stores. They work on any file system that Spark supports."""

import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# Spark's readers skip directories whose names start with an underscore.
PREVIOUS_VERSIONS_DIR = "_previous"
_STAGING_NAME = "_draft"


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM, because fetching them one by one through Py4J is slow.
    statuses = fs.listStatus(hadoop_path)
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet files under ``paths`` recursively, or return an empty DataFrame if no paths."""
    if not paths:
        null_record = lit(None).cast(schema).alias("record")
        return spark.range(1).select(null_record).select("record.*").limit(0)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise ``FileExistsError`` if ``target`` already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}.")


class WrittenFileTracker:
    """Tracks the paths written by this run and restricts deletion to those paths."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written: set[str] = set()

    def note(self, path: str) -> None:
        """Track a file or directory that the caller has just created."""
        self._written.add(path)

    def remove(self, paths: Iterable[str]) -> None:
        """Delete ``paths``, skipping any that are not tracked."""
        for path in self._written.intersection(paths):
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._written.remove(path)


def set_sequential_mtimes(spark: SparkSession, folder: str) -> None:
    """Set distinct modification times on the Parquet files in ``folder``, in file name order."""
    for name in list_child_names(spark, folder):
        if name.endswith(".parquet"):
            time.sleep(0.001)
            fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{name}")
            fs.setTimes(hadoop_path, time.time_ns() // 1_000_000, -1)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as reader:
        return bytes(reader.readAllBytes()).decode()


def write_if_absent(spark: SparkSession, path: str, text: str) -> str:
    """Write a small text file if it does not exist, and return the file's contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        return read_text(spark, path)
    staging_path = f"{path}.draft"
    writer = fs.create(_get_fs_and_path(spark, staging_path)[1])
    try:
        writer.write(bytearray(text.encode()))
    finally:
        writer.close()
    rename(spark, staging_path, path)
    return text


@contextmanager
def replacing(
    spark: SparkSession, folder: str, all_of: str | None = None
) -> Iterator[str]:
    """Yield a staging path whose subdirectories replace those in ``folder`` on success.

    If ``all_of`` names a partition column, partitions missing from the staged output are removed
    too. A failed job leaves the existing output in place. Replaced data is backed up under
    ``_previous`` so that a bad run can be rolled back.
    """
    backup_dir = f"{folder}/{PREVIOUS_VERSIONS_DIR}/{time.time_ns()}"
    staging_dir = f"{backup_dir}/{_STAGING_NAME}"
    yield staging_dir
    staged = {
        name
        for name in list_child_names(spark, staging_dir)
        if not name.startswith(("_", "."))
    }
    existing = set(list_child_names(spark, folder))
    partitions = {name for name in existing if all_of and name.startswith(f"{all_of}=")}
    for name in sorted(staged | partitions):
        if name in existing:
            rename(spark, f"{folder}/{name}", f"{backup_dir}/{name}")
        if name in staged:
            rename(spark, f"{staging_dir}/{name}", f"{folder}/{name}")


def recover_interrupted_replace(spark: SparkSession, folder: str) -> None:
    """Complete the swap if the last ``replacing`` call was interrupted between its two renames."""
    for version in list_child_names(spark, f"{folder}/{PREVIOUS_VERSIONS_DIR}")[-1:]:
        backup_dir = f"{folder}/{PREVIOUS_VERSIONS_DIR}/{version}"
        staging_dir = f"{backup_dir}/{_STAGING_NAME}"
        for name in set(list_child_names(spark, backup_dir)) & set(
            list_child_names(spark, staging_dir)
        ):
            # Move files individually, as rows may have been appended to the target since then.
            make_folder(spark, f"{folder}/{name}")
            for file in list_child_names(spark, f"{staging_dir}/{name}"):
                rename(spark, f"{staging_dir}/{name}/{file}", f"{folder}/{name}/{file}")
