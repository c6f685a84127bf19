"""Parquet folders used as tables: existence checks, reads, and replacing a table's rows.

Rows are only ever appended to a folder. To take rows away, or to merge files, the whole
table is written anew as a version beside it. A version counts from the moment its marker
file exists, so a stop before that leaves the old rows in force, and never a mix. Older
versions stay for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_DONE = ".done"


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a written table (checked on its file system)."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def _finished_versions(spark: SparkSession, path: str) -> list[str]:
    fs, folder = _file_system(spark, f"{path.rstrip('/')}.versions")
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(n.removesuffix(_DONE) for n in names if n.endswith(_DONE))


def current_version(spark: SparkSession, path: str) -> str:
    """The folder that holds the rows of the table at ``path`` now; appends go there too."""
    finished = _finished_versions(spark, path)
    return f"{path.rstrip('/')}.versions/{finished[-1]}" if finished else path


def replace_table(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Put what ``write`` stores in the folder it is given in the place of the table's rows.

    The table must have one writer at a time.
    """
    finished = _finished_versions(spark, path)
    number = int(finished[-1].partition("-")[0]) + 1 if finished else 1
    version = f"{path.rstrip('/')}.versions/{number:08d}-{uuid.uuid4().hex[:8]}"
    write(version)
    fs, marker = _file_system(spark, version + _DONE)
    fs.createNewFile(marker)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` bound to ``schema``, or no rows when it is absent."""
    path = current_version(spark, path)
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def data_files(table: DataFrame) -> set[str]:
    """Names of the files that a stored table is read from; Spark gives every file a name of its own."""
    return {file.rpartition("/")[2] for file in table.inputFiles()}


def file_sizes(table: DataFrame) -> dict[str, int]:
    """Bytes of each file that a stored table is read from, by its path."""
    spark = table.sparkSession
    sizes = {}
    for file in table.inputFiles():
        fs, _ = _file_system(spark, file)
        uri = spark.sparkContext._jvm.java.net.URI(file)
        sizes[file] = fs.getFileStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)).getLen()
    return sizes


def rows_of_files(table: DataFrame, names: Collection[str]) -> DataFrame:
    """The rows of a stored table that are in the named files."""
    return table.where(F.col("_metadata.file_name").isin(sorted(names)))


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """A name that a stream keeps as long as its checkpoint folder exists, to tell its batches from others'."""
    fs, folder = _file_system(spark, checkpoint)
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    known = next((n for n in names if n.startswith("stream-")), None)
    if known is None:
        known = f"stream-{uuid.uuid4().hex[:12]}"
        fs.createNewFile(_file_system(spark, f"{checkpoint.rstrip('/')}/{known}")[1])
    return known.removeprefix("stream-")


def write_batch(rows: DataFrame, path: str, batch: str) -> None:
    """Add one batch of a stream to the table at ``path``, once, however often it is repeated.

    ``batch`` names the stream and the batch. The batch is written aside and then moved to a folder named after it, which makes
    ``batch`` a column of the table. A batch whose folder is there is left out.
    """
    spark = rows.sparkSession
    fs, target = _file_system(spark, f"{path.rstrip('/')}/batch={batch}")
    if fs.exists(target):
        return
    aside = f"{path.rstrip('/')}.writing/{batch}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(aside)
    fs.mkdirs(target.getParent())
    if not fs.rename(_file_system(spark, aside)[1], target):
        raise OSError(f"cannot move batch {batch} into {path}")
