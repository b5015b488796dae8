"""Read and write UTF-8 CSV files with a header row, for exchanging tables with other systems.

A field that contains a comma, double quote or line break is wrapped in double quotes, with inner
quotes doubled (RFC 4180). Surrounding whitespace and backslashes are preserved. Timestamps are
written as `yyyy-MM-dd HH:mm:ss`, followed by any fractional seconds.

By default, nulls and empty strings are both written as an empty field, which is read as null. Set
`keep_empty_text` on both the writer and the reader to round-trip empty strings as `""`.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.catalog import Table

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap the size of each file.
_ROWS_PER_FILE = 2_000_000


def write_csv(
    df: DataFrame,
    folder: str,
    *,
    keep_empty_text: bool = False,
    compression: str = "none",
) -> None:
    """Write `df` as CSV to a new folder. Sort order is preserved across files in name order."""
    timestamp_columns = [
        name for name, data_type in df.dtypes if data_type == "timestamp_ntz"
    ]
    formatted_df = df.withColumns(
        {name: F.col(name).cast("string") for name in timestamp_columns}
    )
    formatted_df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        nullValue="",
        emptyValue='""' if keep_empty_text else "",
        maxRecordsPerFile=_ROWS_PER_FILE,
        compression=compression,
    ).csv(folder)


def export_table(df: DataFrame, table: Table, folder: str) -> None:
    """Export a table as CSV, with columns in schema order and rows sorted by ascending key."""
    write_csv(df.select(*table.columns).orderBy(*table.key), folder)


def read_csv(
    spark: SparkSession, path: str, table: Table, *, keep_empty_text: bool = False
) -> DataFrame:
    """Read CSV files with the table's schema. A header mismatch or malformed row fails the job."""
    # Spark reads an unquoted empty field as the null marker, then converts every field equal to
    # the marker to null. A marker that cannot occur in the data preserves quoted empty strings.
    null_marker = uuid4().hex if keep_empty_text else ""
    reader = spark.read.schema(table.schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        unescapedQuoteHandling="RAISE_ERROR",
        columnPruning=False,
        nullValue=null_marker,
    )
    return reader.csv(path)
