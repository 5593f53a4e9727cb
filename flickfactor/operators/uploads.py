"""Validation of uploaded CSV lines against their schemas.

Spark's CSV reader tolerates some malformed input (stray quotes, irregular numbers) and does not report line numbers.
Uploads are therefore read as lines, then parsed and validated with built-in expressions. A bad line never fails a job.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat,
    count,
    count_if,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)

from flickfactor.sources import schemas

OK = "ok"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
SKIPPED = "skipped"

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
# A quoted field (inner quotes doubled) or an unquoted one. Possessive quantifiers avoid backtracking on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def _split_plain_fields(line: Column, n_fields: int) -> Column:
    """Split on every comma, trim, and strip one pair of enclosing quotes. Return null if the field count is wrong."""
    raw_fields = split(line, ",")
    cleaned_fields = (
        regexp_replace(trim(raw_fields[i]), r'(?s)\A"(.*)"\z', "$1")
        for i in range(n_fields)
    )
    return when(size(raw_fields) == n_fields, array(*cleaned_fields))


def _split_quoted_fields(line: Column, n_fields: int) -> Column:
    """Split using CSV quoting rules. Return null unless the line has exactly ``n_fields`` well-formed fields."""
    is_well_formed = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{n_fields - 1}}}\z"
    )
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(is_well_formed, transform(raw_fields, _unquote))


def _unquote(field: Column) -> Column:
    return replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))


@dataclass(frozen=True)
class UploadFormat:
    """An upload type's name, declared schema, and function for splitting lines into fields."""

    name: str
    schema: str
    cut: Callable[[Column, int], Column]

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each column, in field order."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def header_names(self) -> list[str]:
        """The column names as they appear in the CSV header."""
        return [schemas.CSV_NAMES.get(name, name) for name in self.types]


RATING_UPLOAD = UploadFormat("ratings", schemas.RATINGS, _split_plain_fields)
MOVIE_UPLOAD = UploadFormat("movies", schemas.MOVIES, _split_quoted_fields)


def parse_lines(lines: DataFrame, upload: UploadFormat) -> DataFrame:
    """Parse each line, adding a ``status`` and typed columns, which are null unless the status is 'ok'.

    Empty and header lines are 'skipped' anywhere in the file. A line is 'malformed' if it cannot be split into the
    expected fields, and 'bad_value' if a field is invalid for its type. Empty fields are allowed and become null.
    """
    raw_fields = {
        name: nullif(col("fields")[i], lit("")) for i, name in enumerate(upload.types)
    }
    typed = _with_fields(lines, upload).withColumns(
        {
            name: _try_cast_field(raw_fields[name], upload.types[name])
            for name in raw_fields
        }
    )
    has_bad_value = reduce(
        operator.or_,
        (text.isNotNull() & col(name).isNull() for name, text in raw_fields.items()),
    )
    status = (
        when(_is_skipped(upload), SKIPPED)
        .when(col("fields").isNull(), MALFORMED)
        .when(has_bad_value, BAD_VALUE)
    )
    values = (when(col("status") == OK, col(name)).alias(name) for name in raw_fields)
    return typed.withColumn("status", status.otherwise(OK)).select(
        *lines.columns, "status", *values
    )


def get_accepted_rows(parsed: DataFrame, upload: UploadFormat) -> DataFrame:
    """Return the valid lines as typed rows, with their source file and line number."""
    return parsed.filter(col("status") == OK).select(
        *upload.types, "file_name", "line_no"
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source file, line number and rejection reason."""
    rejected = parsed.filter(col("status").isin(MALFORMED, BAD_VALUE))
    return rejected.select(
        "file_name", "line_no", "line_text", col("status").alias("reason")
    )


def infer_column_types(lines: DataFrame, upload: UploadFormat) -> DataFrame:
    """Infer the narrowest type per file and column, with counts of empty, integer, decimal and text fields."""
    fields = _with_fields(lines.filter(~_is_skipped(upload)), upload)
    text = col("text")
    cells = fields.select(
        "file_name", posexplode("fields").alias("place", "text")
    ).withColumns(
        {
            "integer": _try_cast_field(text, "bigint"),
            "is_number": text.rlike(_DECIMAL_PATTERN),
        }
    )
    counts = cells.groupBy("file_name", "place").agg(
        count_if(text == "").alias("n_null"),
        count("integer").alias("n_integer"),
        count_if(col("is_number") & col("integer").isNull()).alias("n_decimal"),
        count_if(~col("is_number") & (text != "")).alias("n_text"),
        bool_and(col("integer").between(-(2**31), 2**31 - 1)).alias("fits_32_bits"),
    )
    inferred_type = (
        when((col("n_text") > 0) | (col("n_integer") + col("n_decimal") == 0), "string")
        .when(col("n_decimal") > 0, "double")
        .when(col("fits_32_bits"), "int")
        .otherwise("bigint")
    )
    return counts.select(
        lit(upload.name).alias("source"),
        "file_name",
        lit(upload.header_names)[col("place")].alias("column_name"),
        "n_null",
        "n_integer",
        "n_decimal",
        "n_text",
        inferred_type.alias("inferred_type"),
    )


def _with_fields(lines: DataFrame, upload: UploadFormat) -> DataFrame:
    return lines.withColumn("fields", upload.cut(col("line_text"), len(upload.types)))


def _is_skipped(upload: UploadFormat) -> Column:
    return col("line_text").isin("", ",".join(upload.header_names))


def _try_cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``. Return null if a numeric field is not in plain notation or the cast fails."""
    if data_type == "string":
        return text
    return when(
        text.rlike(_INTEGER_PATTERN if data_type == "bigint" else _DECIMAL_PATTERN),
        text.try_cast(data_type),
    )
