"""CSV readers and writers for the exchange listing and the ticker file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import LongType, StructField, StructType

from sharechatter.operators.ranking import number_rows
from sharechatter.sources.publishing import resolve_published_path, publishing

# Maps column names to headers in the exchange's spreadsheet. Unmapped columns use their header as their name.
HEADINGS = {
    "asx_code": "ASX code",
    "company_name": "Company name",
    "security_type": "Security type",
    "isin_code": "ISIN code",
}
_COLUMNS_BY_HEADING = {heading: name for name, heading in HEADINGS.items()}

# Spreadsheet CSV dialect: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export of the listing and add ``row_pos`` in spreadsheet order.

    Values are read as strings to preserve leading zeros, as in ``007``. Multi-file exports are ordered by file
    name. A path ending in ``.parquet`` is read as a listing table that already has ``row_pos``.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).withColumnsRenamed(_COLUMNS_BY_HEADING)
    raw_df = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path)
    with_position_df = raw_df.select(
        "*", "_metadata.file_path", monotonically_increasing_id().alias("_line")
    )
    numbered_df = number_rows(with_position_df, col("file_path"), ["_line"], "row_pos")
    return numbered_df.drop("file_path", "_line").withColumnsRenamed(
        _COLUMNS_BY_HEADING
    )


def write_listing(listing_df: DataFrame, path: str) -> None:
    """Export a listing table to a new directory in the CSV format expected by :func:`read_listing`."""
    export_df = (
        listing_df.orderBy("row_pos").drop("row_pos").withColumnsRenamed(HEADINGS)
    )
    export_df.write.options(**_CSV_OPTIONS, quoteAll=True).csv(path)


def write_tickers(tickers_df: DataFrame, path: str) -> str:
    """Replace the ticker CSV in ``<path>/data`` and return that directory.

    Rows are sorted by ``term_pos``, which is the first column and has an empty header.
    """
    export_df = tickers_df.orderBy("term_pos").withColumnsRenamed(
        {"term_pos": "", **HEADINGS}
    )
    with publishing(tickers_df.sparkSession, path) as staging_path:
        export_df.write.options(**_CSV_OPTIONS, emptyValue="").csv(staging_path)
    return resolve_published_path(tickers_df.sparkSession, path)


def read_tickers(spark: SparkSession, path: str) -> DataFrame:
    """Read a ticker file published by :func:`write_tickers`, or a plain CSV with the same layout."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True)
    data_path = resolve_published_path(spark, path)
    _, *data_fields = reader.csv(data_path).schema
    raw_df = reader.schema(StructType([StructField("", LongType()), *data_fields])).csv(
        data_path
    )
    return raw_df.withColumnsRenamed({"": "term_pos", **_COLUMNS_BY_HEADING})
