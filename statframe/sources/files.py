"""CSV and Parquet sinks with exact round trips, and materialised tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statframe.session import work_dir

# Written timestamps keep microseconds and an explicit UTC offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# On reading, NULL is recognised only for an unquoted empty field: the writer puts
# NULL as an empty field and an empty string as "".  The reader's null marker is set to
# a text that no written field can hold, so a quoted empty field stays "".
_READ_NULL_MARKER = "\u0000"


def csv_options(header: bool = True) -> dict[str, str]:
    """Options shared by writer and reader: header, doubled-quote escaping, multi-line records."""
    return {
        "header": str(header).lower(),
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "timestampFormat": CSV_TIMESTAMP_FORMAT,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "encoding": "UTF-8",
        # keep text exactly: the writer would otherwise trim leading and trailing spaces
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> str:
    """Write ``df`` as CSV with a header and no row-number column; returns ``path``.

    ``single_file`` coalesces to one file, meant for small results such as samples.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**csv_options()).option("nullValue", "").option("emptyValue", '""').csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV written by ``write_csv`` (or any CSV with doubled quotes and quoted line breaks).

    With a ``schema`` the columns are typed without an inference pass; without one,
    types are inferred from the files.
    """
    reader = spark.read.options(**csv_options()).option("nullValue", _READ_NULL_MARKER).option("emptyValue", "")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a Parquet table; returns ``path``."""
    df.write.mode(mode).parquet(path)
    return path


def save_and_reload(df: DataFrame, job: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and return a frame reading it back.

    The returned frame's lineage starts at the written files.
    """
    spark = df.sparkSession
    path = work_dir(spark, job)
    if fmt == "parquet":
        write_parquet(df, path)
        return spark.read.parquet(path)
    if fmt == "csv":
        write_csv(df, path)
        return read_csv(spark, path, df.schema)
    raise ValueError(f"unknown format {fmt!r}")


def materialize(df: DataFrame, name: str | None = None) -> DataFrame:
    """Evaluate ``df`` once and keep it in memory (spilling to disk) for reuse.

    With a ``name`` the cached table is also reachable from SQL text.  The caller
    releases it with ``unpersist()`` when done.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    if name and spark.catalog.tableExists(name) and spark.catalog.isCached(name):
        # release the copy an earlier run kept under this name before replacing it
        spark.catalog.uncacheTable(name)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    if name:
        kept.createOrReplaceTempView(name)
    return kept
