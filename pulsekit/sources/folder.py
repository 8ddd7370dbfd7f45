"""Export files as devices leave them on disk.

A folder of files becomes rows of the landed-exports table, so that every job
on that table also takes a folder, in batch or as a stream.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def _empty_files(files: DataFrame, file_system) -> list[tuple]:
    """Those of the listed ``files`` that have no content, as rows of ``_FILE``; Spark's readers pass over them.

    Only these are looked up one by one, since a call for each file of a large
    folder takes longer than reading it.
    """
    spark, jvm = files.sparkSession, files.sparkSession.sparkContext._jvm
    # Names are escaped, so none holds a line break.
    names = jvm.org.apache.hadoop.util.StringUtils.join("\n", files._jdf.inputFiles())
    listed = spark.createDataFrame([(name,) for name in names.split("\n") if name], "name string")
    # A local file's name may start with one slash or three.
    listed, read = (df.select(F.regexp_replace(name, "^([^/:]+):///", "$1:/").alias("name"))
                    for df, name in ((listed, "name"), (files, "_metadata.file_path")))
    found = []
    for row in listed.join(read, "name", "left_anti").collect():
        file = file_system.getFileStatus(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row.name)))
        if file.getLen() == 0:
            changed = datetime.fromtimestamp(file.getModificationTime() / 1000)
            found.append((file.getPath().toString(), changed, 0, bytearray()))
    return found


def read_export_folder(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """The files below ``folder``, subfolders included, as landed exports with their ``size_bytes``.

    ``file_path`` is the path below the folder with a leading slash, unescaped;
    ``file_id`` a hash of it; ``arrived_ts`` the time of the last change.
    Content is taken as UTF-8, and bytes that are not stay as they are. With
    ``stream`` the result is a stream of files as they appear, without empty
    ones.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = file_system.makeQualified(path).toString()
    reader = (spark.readStream if stream else spark.read).format("binaryFile").schema(_FILE)
    files = reader.option("recursiveFileLookup", "true").load(folder)
    if not stream:
        files = files.union(spark.createDataFrame(_empty_files(files, file_system), _FILE))
    name = F.substring("path", len(root.rstrip("/")) + 1, 1 << 30)
    return files.select(
        F.xxhash64(name).alias("file_id"), name.alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("arrived_ts"),
        F.col("content").cast("string").alias("content"), F.col("length").alias("size_bytes"))
