"""Headed CSV folders for the bronze and silver layers.

Spark's CSV defaults alter data: the writer trims edge whitespace, escapes
quotes with a backslash and writes an empty string as ``""``. These options
make a write followed by a read return the same text. By default an empty
string and NULL both come back as NULL, as a CSV file cannot tell them
apart; with ``keep_empty`` an empty string is written quoted (``""``) and
NULL as nothing, and the reader keeps the two apart. Raw values may hold line feeds, so raw
folders are read with ``multiLine``; such files cannot be split, which is why
writers cap the rows per part file and parallelism comes from the number of
files. Cleaned layers hold no line breaks and are read line by line, which
lets Spark split their files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schema import all_string_schema

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# What a reader that keeps empty strings takes an unquoted empty field for,
# before turning it into NULL. Spark compares read text with this value, so a
# stored value equal to it would read back as NULL; writers that keep empty
# strings refuse such a value.
NULL_MARK = "\u0001missing value\u0001"

# Rows per part file. Multi-line CSV is read one file per task, so bounded
# files keep read tasks bounded however large a layer grows. Raw rows can be
# a few kilobytes (long project names), so 100,000 of them stay well under a
# gigabyte per task.
MAX_ROWS_PER_FILE = 100_000


def write_csv_layer(
    df: DataFrame, path: str, max_rows_per_file: int = MAX_ROWS_PER_FILE, keep_empty: bool = False
) -> None:
    """Replace the folder at ``path`` with ``df`` as headed CSV part files.

    With ``keep_empty`` an empty string is written as ``""`` so that
    ``read_csv_layer(..., keep_empty=True)`` returns it as an empty string
    rather than NULL; a text value equal to ``NULL_MARK`` fails the write.
    """
    options = {**WRITE_OPTIONS}
    if keep_empty:
        options["emptyValue"] = '""'
        df = df.select(*[_refuse_null_mark(f.name) if isinstance(f.dataType, T.StringType) else quoted(f.name)
                         for f in df.schema.fields])
    (
        df.write.mode("overwrite")
        .options(**options)
        .option("maxRecordsPerFile", max_rows_per_file)
        .csv(path)
    )


def quoted(name: str) -> Column:
    """The column of this very name, which may hold dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _refuse_null_mark(name: str) -> Column:
    value = quoted(name)
    message = F.lit(f"text in column {name} equals the CSV layer's NULL mark")
    return F.when(value == NULL_MARK, F.raise_error(message)).otherwise(value).alias(name)


def read_csv_layer(
    spark: SparkSession, path: str, columns, multi_line: bool = True, keep_empty: bool = False
) -> DataFrame:
    """Read a headed CSV folder with every column as text.

    The header must name ``columns`` in that order, or the read fails; no
    type is inferred, so identifiers keep leading zeros. ``multi_line=False``
    is for layers whose values hold no line breaks; their files are split
    across tasks. ``keep_empty`` reads a folder written with ``keep_empty``,
    returning ``""`` for empty strings and NULL for missing values.
    """
    options = {**READ_OPTIONS, "multiLine": "true" if multi_line else "false"}
    if keep_empty:
        options["nullValue"] = NULL_MARK
    return spark.read.options(**options).schema(all_string_schema(columns)).csv(path)
