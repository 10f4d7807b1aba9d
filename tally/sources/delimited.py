"""Headerless comma-separated uploads, parsed and validated with Spark SQL.

Lines arrive as rows of text (one row per line, with its file name and line
number).  Parsing follows a fixed five-column layout

    student_id,name,department,marks,semester

Every comma splits, double quotes are ordinary characters and nothing is
trimmed.  Each line gets exactly one validation outcome, the first that
applies:

    header          the header line itself
    blank           an empty line
    field_count     not exactly five fields
    bad_student_id  student_id is not 1 to 18 ASCII digits
    bad_number      marks or semester is neither empty, ``\\N``, nor an
                    optional '-' followed by 1 to 9 digits
    valid           everything else

All checks are column expressions, so parsing is a map-only stage that
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "student_id,name,department,marks,semester"
FIELDS = ["student_id", "name", "department", "marks", "semester"]
NULL_TOKEN = "\\N"

_ID = r"^[0-9]{1,18}\z"
_NUMBER = r"^(-?[0-9]{1,9})?\z"


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def _nullable(value: Column) -> Column:
    """Empty and ``\\N`` fields become NULL."""
    return F.when((value == F.lit("")) | (value == F.lit(NULL_TOKEN)), None).otherwise(value)


def _number_ok(value: Column) -> Column:
    return (value == F.lit(NULL_TOKEN)) | value.rlike(_NUMBER)


def classify(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``outcome`` (see the module doc) and ``parts`` (the split fields)."""
    line = F.col(line_col)
    parts = F.split(line, ",", -1)
    outcome = (
        F.when(line == F.lit(HEADER), "header")
        .when(line == F.lit(""), "blank")
        .when(F.size(parts) != 5, "field_count")
        .when(~_field(parts, 0).rlike(_ID), "bad_student_id")
        .when(~(_number_ok(_field(parts, 3)) & _number_ok(_field(parts, 4))), "bad_number")
        .otherwise("valid")
    )
    return lines.withColumn("parts", parts).withColumn("outcome", outcome)


def typed_rows(classified: DataFrame, keep: list[str]) -> DataFrame:
    """Valid lines as typed marks rows, preceded by the ``keep`` columns."""
    parts = F.col("parts")
    return classified.where(F.col("outcome") == "valid").select(
        *keep,
        _field(parts, 0).cast("bigint").alias("student_id"),
        _nullable(_field(parts, 1)).alias("name"),
        _nullable(_field(parts, 2)).alias("department"),
        _nullable(_field(parts, 3)).cast("int").alias("marks"),
        _nullable(_field(parts, 4)).cast("int").alias("semester"),
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines that are neither header, blank nor valid, with their reason."""
    return classified.where(~F.col("outcome").isin("header", "blank", "valid")).select(
        "line_id", "file_name", "line_no", "line", F.col("outcome").alias("reason")
    )


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Line count per file and validation outcome."""
    return classified.groupBy("file_name", "outcome").agg(
        F.count(F.lit(1)).alias("line_count")
    )


def _text_options(sep: str, quoted: bool) -> dict:
    options = {"sep": sep, "nullValue": NULL_TOKEN, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    return options | ({"quote": '"', "escape": '"'} if quoted else {"quote": ""})


def read_delimited(spark, path: str | list[str], schema: str, sep: str = ",", quoted: bool = False) -> DataFrame:
    """Read headerless delimited text files with a declared schema.

    ``\\N`` means NULL; fields that do not parse as their declared type read as
    NULL, and extra fields are dropped.  Quotes are ordinary characters unless the
    files are ``quoted``: then quotes enclose a text that holds separators, and two
    stand for one.  A row is always one line.
    """
    return spark.read.schema(schema).options(**_text_options(sep, quoted), mode="PERMISSIVE").csv(path)


def append_delimited(spark, paths: str | list[str], schema: str, table_path: str, sep: str = ",") -> DataFrame:
    """Append the rows of headerless delimited files to the Parquet table at ``table_path``.

    All given files are read in one job; the source files are left in place.
    Returns the whole table.
    """
    read_delimited(spark, paths, schema, sep).write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def read_csv_header(spark, path: str | list[str], schema: str | None = None) -> DataFrame:
    """Read CSV files whose first line is a header.

    Without ``schema`` the column types are inferred, which costs one extra
    pass over the files; passing the schema skips it.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", quoted: bool = False) -> None:
    """Write ``df`` as headerless delimited text with ``\\N`` for NULL at a new ``path``.

    ``read_delimited`` with the same arguments gives the same rows back, if no text
    has a line break; without ``quoted``, texts may have no separators either.
    """
    df.write.mode("errorifexists").options(**_text_options(sep, quoted)).csv(path)
