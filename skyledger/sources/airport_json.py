"""Read airport source files, each containing a single multi-line JSON array."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, from_json, lit, when
from pyspark.sql.types import DoubleType

from skyledger.functions.measures import finite_or_null
from skyledger.schemas import AIRPORTS
from skyledger.sources.folders import read_documents

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_json_array(content_col: str) -> Column:
    """Parse a document into an array of strings, or null unless it is exactly one complete JSON array.

    Spark's parser returns partial results for malformed JSON and ignores trailing content. To detect both,
    the array is wrapped in an object with a final sentinel field that is parsed only if the array is valid.
    """
    wrapped = concat(lit('{"items":'), content_col, lit(',"complete":true}'))
    document = from_json(
        wrapped, "items array<string>, complete boolean", _STRICT_JSON_OPTIONS
    )
    return when(document["complete"], document["items"])


def parse_airport_files(files_df: DataFrame) -> DataFrame:
    """Parse the valid JSON documents in ``content`` into one row per airport, using the ``AIRPORTS`` schema.

    Objects are parsed individually, so a type mismatch nulls only the affected field.
    """
    objects_df = files_df.select(
        explode(_parse_json_array("content")).alias("text")
    ).filter(col("text").startswith("{"))
    airports_df = objects_df.select(
        from_json("text", AIRPORTS, _STRICT_JSON_OPTIONS).alias("airport")
    )
    # Spark parses the strings "NaN" and "Infinity" as doubles; null them like any other non-numeric string.
    finite_cols = {
        field.name: finite_or_null(field.name)
        for field in AIRPORTS
        if field.dataType == DoubleType()
    }
    return airports_df.select("airport.*").withColumns(finite_cols)


def unreadable_airport_files(files_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each document that is not a complete JSON array."""
    return files_df.filter(_parse_json_array("content").isNull()).select("file_name")


def read_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Read airports from the JSON files under ``folder``."""
    return parse_airport_files(read_documents(spark, folder))
