"""Read input tables with their declared schemas and write typed output tables."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from flickfactor.sources import csv_files, schemas
from flickfactor.sources.files import Location, replace_output

FORMATS = ("parquet", "csv", "orc", "json")


def table_path(data_dir: str, name: str) -> str:
    """Return the path under ``data_dir`` of a table listed in :data:`.schemas.TABLES`."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` with its declared schema."""
    return read_input(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_input(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a file, directory or glob from any file system, in the format returned by :func:`detect_format`."""
    file_format = detect_format(spark, path)
    if file_format == "csv":
        return csv_files.read_csv(spark, path, schema)
    return spark.read.load(path, file_format, schema)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an upload as numbered lines, from CSV files or from a table that already holds their lines."""
    if detect_format(spark, path) == "csv":
        return csv_files.read_text_lines(spark, path)
    return read_input(spark, path, schemas.LINES)


def detect_format(spark: SparkSession, path: str) -> str:
    """Detect the format from the path's extension, then from the extensions of its files. Defaults to CSV."""
    extensions = posixpath.basename(path.rstrip("/")).split(".")[1:]
    if matched_formats := [
        extension for extension in extensions if extension in FORMATS
    ]:
        return matched_formats[-1]
    directory, partition_glob = Location(spark, path), ""
    while directory.has_match(f"{partition_glob}*=*"):
        partition_glob += "*=*/"
    return next(
        (name for name in FORMATS if directory.has_match(f"{partition_glob}*.{name}*")),
        "csv",
    )


def write_table(
    df: DataFrame, output_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Write ``df`` as table ``name`` under ``output_dir``, overwriting any existing output, and read it back."""
    path = replace_output(
        df.sparkSession, output_dir, name, df.write.format(file_format).save
    )
    return df.sparkSession.read.load(path, file_format, df.schema)
