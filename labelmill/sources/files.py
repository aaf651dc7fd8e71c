"""Hadoop FileSystem helpers for small files such as markers, manifests and model artifacts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_CHUNK_BYTES = 16 * 1024**2


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError`` unless the path exists or matches as a glob."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not (file_system.exists(hadoop_path) or file_system.globStatus(hadoop_path)):
        raise FileNotFoundError(f"{description} not found: {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and no trailing slash."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def plain_uri(uri: str) -> str:
    """Normalize a hostless URI from listing format (``file:///a``) to scan format (``file:/a``)."""
    return uri.replace(":///", ":/", 1)


def require_no_path_overlap(
    spark: SparkSession, output: str, *protected_paths: str
) -> None:
    """Raise ``ValueError`` if overwriting ``output`` would delete any of ``protected_paths``."""
    for path in protected_paths:
        if f"{qualify_path(spark, path)}/".startswith(
            f"{qualify_path(spark, output)}/"
        ):
            raise ValueError(f"Writing to {output} would replace {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is not a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
    return sorted(iter_names_descending(spark, folder))


def iter_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a folder's entry names in descending order, fetching them lazily from the JVM."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        # Py4J can only resolve the Arrays.sort overload for an Object[].
        statuses = file_system.listStatus(hadoop_path)
        java = spark._jvm.java
        sorted_statuses = spark.sparkContext._gateway.new_array(
            java.lang.Object, len(statuses)
        )
        java.lang.System.arraycopy(statuses, 0, sorted_statuses, 0, len(statuses))
        java.util.Arrays.sort(sorted_statuses)
        yield from (status.getPath().getName() for status in reversed(sorted_statuses))


def list_files_recursive(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of every file under a folder, building the DataFrame within the JVM.

    Entries whose names start with ``_`` or ``.`` are flagged ``hidden``; Spark's readers skip them.
    """
    jvm = spark._jvm

    def to_dataframe(paths: JavaObject, hidden: bool) -> DataFrame:
        object_array = spark.sparkContext._gateway.new_array(
            jvm.java.lang.Object, len(paths)
        )
        jvm.java.lang.System.arraycopy(paths, 0, object_array, 0, len(paths))
        path_strings = jvm.org.apache.commons.lang3.ArrayUtils.toStringArray(
            object_array
        )
        jvm.java.lang.System.arraycopy(path_strings, 0, object_array, 0, len(paths))
        string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
        dataset = spark._jsparkSession.createDataset(
            jvm.java.util.Arrays.asList(object_array), string_encoder
        )
        return DataFrame(dataset.toDF(), spark).selectExpr(
            "replace(value, ':///', ':/') AS path", f"{hidden} AS hidden"
        )

    scan_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    listing_df = to_dataframe(scan_df._jdf.inputFiles(), False)
    file_system = _resolve_hadoop_path(spark, folder)[0]
    while file_system.globStatus(_resolve_hadoop_path(spark, f"{folder}/*")[1]):
        if hidden_statuses := file_system.globStatus(
            _resolve_hadoop_path(spark, f"{folder}/[_.]*")[1]
        ):
            paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(hidden_statuses)
            listing_df = listing_df.union(to_dataframe(paths, True))
        folder = f"{folder}/[^_.]*"
    return listing_df


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire file into memory."""
    require_path(spark, path, "File")
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return b"".join(iter(lambda: stream.readNBytes(_CHUNK_BYTES), b""))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a file, creating parent folders as needed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        for start in range(0, len(content), _CHUNK_BYTES):
            stream.write(content[start : start + _CHUNK_BYTES])


def count_row_groups(spark: SparkSession, uri: str) -> int:
    """Read the number of row groups from a Parquet file's footer."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, file_system.getConf()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return len(reader.getRowGroups())


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
