"""Read and write CSV files with a header, round-tripping arbitrary text unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting. A fixed line separator keeps line breaks inside values from being normalised.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV files, overwriting any previous export."""
    df.write.options(**_CSV_OPTIONS, quoteAll=True).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export. CSV cannot distinguish empty strings from nulls, so both become null."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).schema(schema).csv(path)
