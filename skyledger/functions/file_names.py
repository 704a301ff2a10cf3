"""Extract metadata from the names and paths of delivered and staged files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from skyledger.functions import ColumnOrName, as_column
from skyledger.functions.labels import lookup_label
from skyledger.schemas import GOLD_TARGETS

# File name suffix of a monthly delivery, excluding the extension: series, year and month.
DELIVERY_NAME_PATTERN = r"1987_present_(\d{4})_(\d{1,2})"


def _suffix_pattern(extension: str) -> str:
    return rf"{DELIVERY_NAME_PATTERN}\.{extension}\z"


def is_delivery(name: ColumnOrName, extension: str) -> Column:
    """Check whether a file name matches the monthly delivery pattern. Case- and whitespace-sensitive."""
    return as_column(name).rlike(_suffix_pattern(extension))


def extract_delivery_period(name: ColumnOrName, extension: str) -> dict[str, Column]:
    """Extract unvalidated ``year`` and ``month`` from a delivery file name. Both are null if it does not match."""
    return {
        "year": regexp_extract(name, _suffix_pattern(extension), 1).try_cast("int"),
        "month": regexp_extract(name, _suffix_pattern(extension), 2).try_cast("int"),
    }


def extract_feed(name: ColumnOrName, extension: str) -> Column:
    """Extract the sender prefix, which may be empty, from a valid delivery file name."""
    return regexp_replace(name, _suffix_pattern(extension), "")


def landing_folder(name: ColumnOrName) -> Column:
    """Build the ``year=YYYY/month=MM`` partition path from a valid CSV delivery file name."""
    year, month = (
        regexp_extract(name, _suffix_pattern("csv"), group) for group in (1, 2)
    )
    return concat(lit("year="), year, lit("/month="), lpad(month, 2, "0"))


def top_folder(path: ColumnOrName) -> Column:
    """Return the path segment before the first slash, or null if there is no slash."""
    return when(as_column(path).contains("/"), substring_index(path, "/", 1))


def target_table(path: ColumnOrName) -> Column:
    """Return the target warehouse table for a staged file, or null for marker files, logs and unknown folders."""
    table_by_folder = {target.folder: target.table for target in GOLD_TARGETS}
    return when(
        as_column(path).endswith(".parquet"),
        lookup_label(top_folder(path), table_by_folder),
    )
