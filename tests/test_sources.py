"""Tests for reading and writing CSV files and typed tables. All rows are synthetic."""

import gzip
import itertools

import pytest
from pyspark.sql.functions import raise_error

from flickfactor.sources import csv_files, files, schemas, tables
from tests.support import assert_same_rows, configured, make_df, to_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    ' "quoted", ',
    "back\\slash\\",
    "two\nlines\r\n",
    "\r",
    "NULL",
    "#1",
    "Céline Дима",
    '""',
]


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        "rating,note, movie_id,userId\n4.5,fine,2,8589934592\n,,3,1\n"
    )
    df = tables.read_input(spark, str(tmp_path), schemas.RATINGS)
    assert df.columns == ["user_id", "movie_id", "rating", "rated_at"]
    assert_same_rows(df, [(2**33, 2, 4.5, None), (1, 3, None, None)])


def test_malformed_records_are_counted_and_rejected_unless_lenient(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        "userId,movieId,rating\n1,2,4.5\n1,3,high\n1,4\n1,5,2,9\n"
    )
    with pytest.raises(ValueError, match="has 3 broken records, such as '1,3,high'"):
        tables.read_input(spark, str(tmp_path), schemas.RATINGS)
    with configured(spark, {csv_files.LENIENT_SETTING: True}), pytest.warns(
        match="has 3 broken records"
    ):
        df = tables.read_input(spark, str(tmp_path), schemas.RATINGS).select(
            "movie_id", "rating"
        )
    assert_same_rows(df, [(2, 4.5), (3, None), (4, None), (5, 2.0)])


def test_quoted_newline_requires_multiline_mode(spark, tmp_path):
    movies = [(1, "Two\nLines", "Noir", "Ana Orr", "Bo Pike")]
    path = csv_files.write_csv(
        make_df(spark, movies, schemas.MOVIES), str(tmp_path), "movies"
    )
    with pytest.raises(ValueError, match="has 2 broken records"):
        tables.read_input(spark, path, schemas.MOVIES)
    with configured(spark, {csv_files.MULTI_LINE_SETTING: True}):
        assert_same_rows(tables.read_input(spark, path, schemas.MOVIES), movies)


def test_csv_missing_required_columns_is_rejected(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text("1,2,4.5,0\n")
    with pytest.raises(ValueError, match=r"lacks \['movieId', 'rating', 'userId'\]"):
        tables.read_input(spark, str(tmp_path), schemas.RATINGS)


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("userId,movieId,rating\n1,2,3\n")
    (tmp_path / "b.csv").write_text("movieId,userId,rating\n2,1,3\n")
    with pytest.raises(Exception, match="header does not conform"):
        tables.read_input(spark, str(tmp_path), schemas.RATINGS).collect()


def test_empty_csv_file_has_no_rows(spark, tmp_path):
    (tmp_path / "ratings.csv").touch()
    assert tables.read_input(spark, str(tmp_path), schemas.RATINGS).isEmpty()


def test_types_are_inferred_only_without_schema(spark, tmp_path):
    (tmp_path / "movies.csv").write_text("movieId,title,genres\n1,1984,Drama\n")
    assert csv_files.read_csv(spark, str(tmp_path), None).dtypes[:2] == [
        ("movie_id", "int"),
        ("title", "int"),
    ]
    assert to_tuples(csv_files.read_csv(spark, str(tmp_path), schemas.MOVIES)) == [
        (1, "1984", "Drama", None, None)
    ]


def test_write_csv_round_trips_and_overwrites_only_its_target(spark, tmp_path):
    schema = "movie_id bigint, title string, year int"
    rows = [(i, text, i % 2 or None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    (tmp_path / "neighbour").touch()
    csv_files.write_csv(
        make_df(spark, [(99, "earlier", 1999)], schema),
        str(tmp_path),
        "titles",
        ["year"],
    )
    path = csv_files.write_csv(
        make_df(spark, rows, schema), str(tmp_path), "titles", ["year"]
    )
    assert_same_rows(csv_files.read_csv_output(spark, path, schema), rows)
    assert (tmp_path / "neighbour").exists()


def test_previous_output_is_preserved_on_failure_and_backed_up_on_success(
    spark, tmp_path
):
    tables.write_table(spark.range(1), str(tmp_path), "numbers")
    failing_df = spark.range(1).select(
        raise_error("broken on purpose").cast("long").alias("id")
    )
    with pytest.raises(Exception, match="broken on purpose"):
        tables.write_table(failing_df, str(tmp_path), "numbers")
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 1

    assert tables.write_table(spark.range(2), str(tmp_path), "numbers").count() == 2
    assert {path.name for path in tmp_path.iterdir()} == {
        "numbers",
        files.REPLACED_FOLDER,
    }
    (backup_path,) = (tmp_path / files.REPLACED_FOLDER).glob("*/numbers")
    assert spark.read.parquet(str(backup_path)).count() == 1


def test_special_character_sequences_round_trip_through_csv(spark, tmp_path):
    special_chars = '\0",\\\n\r \ta#\ufeff\u2028'
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    schema = "movie_id bigint, title string, genres string"
    rows = [(i, text, texts[-i]) for i, text in enumerate(texts)]
    path = csv_files.write_csv(make_df(spark, rows, schema), str(tmp_path), "titles")
    assert sorted(to_tuples(csv_files.read_csv_output(spark, path, schema))) == rows


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_read_input_detects_file_format(spark, tmp_path, file_format):
    rows = [(2**40 + i, text, text, None, "") for i, text in enumerate(EDGE_CASE_TEXTS)]
    tables.write_table(
        make_df(spark, rows, schemas.MOVIES), str(tmp_path), "movies", file_format
    )
    assert_same_rows(
        tables.read_input(spark, (tmp_path / "movies").as_uri(), schemas.MOVIES), rows
    )


def test_line_numbers_are_preserved_across_splits_and_compression(spark, tmp_path):
    lines = [
        "" if line_number % 7 == 0 else f"line {line_number}"
        for line_number in range(1, 400)
    ]
    (tmp_path / "large.csv").write_text("".join(f"{line}\r\n" for line in lines))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        rows = to_tuples(tables.read_lines(spark, str(tmp_path)))
    expected = [
        ("large.csv", line_number, text) for line_number, text in enumerate(lines, 1)
    ]
    assert sorted(row[1:] for row in rows) == [
        *expected,
        ("packed.csv.gz", 1, "one"),
        ("packed.csv.gz", 2, "two"),
    ]
    assert len({line_id for line_id, *_ in rows}) == len(rows)
