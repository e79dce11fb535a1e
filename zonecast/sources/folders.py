"""File and directory helpers built on the Spark session's Hadoop FileSystem."""

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def find_any_file(spark: SparkSession, path: str) -> str | None:
    """Return the path of any file in a directory without listing the rest, or None if it has no files."""
    file_system, hadoop_path = _resolve(spark, path)
    files = file_system.listFiles(hadoop_path, False)
    return files.next().getPath().toString() if files.hasNext() else None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that non-Spark readers resolve the same location."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created in the current run."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Like :func:`remove`, but defer deletion until the application exits."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.deleteOnExit(hadoop_path)
