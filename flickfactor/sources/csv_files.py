"""CSV I/O: typed reads, line numbering for validation, and lossless round trips."""

import uuid
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    min_by,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from flickfactor.sources.files import replace_output
from flickfactor.sources.schemas import CSV_NAMES, OPTIONAL_IN_CSV
from flickfactor.sources.scratch import materialize

# Standard CSV: quotes inside a field are escaped by doubling, and backslashes are literal.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# If unset, this option defaults to the NUL character, which the reader then drops from fields containing a quote.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "charToEscapeQuoteEscaping": '"'}

# Multiline CSV files are not splittable, so cap their size: each one is read by a single task.
_ROWS_PER_FILE = 2_000_000

# Session configs, both false by default: whether to allow line breaks in quoted fields (each file is then read by a
# single task), and whether to tolerate corrupt records.
MULTI_LINE_SETTING = "spark.flickfactor.csv.multiLine"
LENIENT_SETTING = "spark.flickfactor.csv.lenient"

_CORRUPT_RECORD_COLUMN = "_broken_record"


def read_csv(spark: SparkSession, path: str, schema: str | None) -> DataFrame:
    """Read CSV files that share the same header.

    Columns are matched by name, using either spelling in :data:`.schemas.CSV_NAMES`, so order does not matter and extra
    columns are ignored. Without a schema, all columns are kept and their types are inferred in an extra pass.

    With a schema, the extra pass counts corrupt records (wrong field count or type mismatch) and raises ValueError if
    there are any. If :data:`LENIENT_SETTING` is enabled, it warns instead and invalid values are read as null.
    """
    multi_line = spark.conf.get(MULTI_LINE_SETTING, "false")
    reader = spark.read.options(
        **_CSV_READ_OPTIONS, enforceSchema=False, multiLine=multi_line
    )
    column_mapping = {csv_name: name for name, csv_name in CSV_NAMES.items()}
    if schema is None:
        return reader.csv(path, inferSchema=True).withColumnsRenamed(column_mapping)

    target_schema = StructType.fromDDL(schema)
    header = reader.csv(path).columns or target_schema.names
    column_names = [
        column_mapping.get(csv_name.strip(), csv_name.strip()) for csv_name in header
    ]
    if missing := set(target_schema.names) - set(column_names) - OPTIONAL_IN_CSV:
        raise ValueError(
            f"the header of {path} lacks {sorted(CSV_NAMES.get(name, name) for name in missing)}"
        )
    types = (
        target_schema[name].dataType if name in target_schema.names else StringType()
        for name in column_names
    )
    fields = list(map(StructField, header, types))
    validation_df = reader.csv(
        path,
        StructType(fields.copy()).add(_CORRUPT_RECORD_COLUMN, "string"),
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    _check_corrupt_records(validation_df, path)
    return reader.csv(path, StructType(fields)).toDF(*column_names).to(target_schema)


def write_csv(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> str:
    """Write ``df`` as CSV to ``name`` under ``output_dir``, replacing any existing output, and return its path."""
    writer = df.withColumnsRenamed(CSV_NAMES).write.partitionBy(*partition_by)
    writer = writer.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
    )
    return replace_output(df.sparkSession, output_dir, name, writer.csv)


def read_csv_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read :func:`write_csv` output losslessly, preserving line breaks and distinguishing empty strings from nulls."""
    # By default, the reader also treats a quoted empty field as null. A unique nullValue sentinel prevents this.
    lossless_options = {
        "multiLine": True,
        "lineSep": "\n",
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    }
    return spark.read.options(**_CSV_READ_OPTIONS, **lossless_options).csv(
        path, schema=schema
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of (line_id, file_name, line_no, line_text)."""
    return add_line_numbers(
        materialize(in_read_order(with_source_metadata(spark.read.text(path))), "lines")
    )


def with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text source with their source file and input split offset."""
    metadata_columns = (
        f"_metadata.{field}" for field in ("file_path", "file_name", "file_block_start")
    )
    return text_df.select(col("value").alias("line_text"), *metadata_columns)


def in_read_order(lines: DataFrame) -> DataFrame:
    """Add a unique ``line_id``, increasing within each input split. Call directly after the read, then materialize."""
    return lines.withColumn("line_id", monotonically_increasing_id())


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Compute line numbers from per-split line counts, so that large files are still processed in parallel."""
    split_keys = ["file_path", "file_block_start"]
    split_stats = lines.groupBy(*split_keys).agg(
        F.max("line_id").alias("last_id"), count("*").alias("n_lines")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = split_stats.select(
        *split_keys, (last_line_no - col("last_id")).alias("shift")
    )
    line_no = (col("line_id") + col("shift")).alias("line_no")
    return lines.join(offsets, split_keys).select(
        "line_id", "file_name", line_no, "line_text"
    )


def _check_corrupt_records(df: DataFrame, path: str) -> None:
    # The reader only validates referenced columns, so include all of them in the sample to prevent column pruning.
    sample_expr = min_by(struct("*"), _CORRUPT_RECORD_COLUMN)
    n_corrupt, sample = (
        df.filter(col(_CORRUPT_RECORD_COLUMN).isNotNull())
        .agg(count("*"), sample_expr)
        .first()
    )
    if not n_corrupt:
        return
    message = f"{path} has {n_corrupt} broken records, such as {sample[_CORRUPT_RECORD_COLUMN][:200]!r}"
    if df.sparkSession.conf.get(LENIENT_SETTING, "false").lower() != "true":
        raise ValueError(
            f"{message}; see the settings {MULTI_LINE_SETTING} and {LENIENT_SETTING}"
        )
    warnings.warn(message, stacklevel=3)
