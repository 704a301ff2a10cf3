"""Completeness checks, row count checks and change detection for monthly deliveries."""

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    explode,
    from_json,
    lit,
    max_by,
    octet_length,
    try_element_at,
    xxhash64,
)

from skyledger.functions import ColumnOrName, as_column
from skyledger.functions.file_names import (
    extract_delivery_period,
    extract_feed,
    is_delivery,
)
from skyledger.functions.measures import any_of
from skyledger.schemas import DELIVERY_KEY

# A complete month of domestic flights is expected to exceed this row count.
MIN_EXPECTED_ROWS = 400_000

_MIB = 1024 * 1024


def looks_good(min_rows: int = MIN_EXPECTED_ROWS) -> Column:
    """Check whether a file's ``row_count`` exceeds the threshold for a complete month."""
    return col("row_count") > min_rows


def audit_file_row_counts(
    lines: DataFrame, min_rows: int = MIN_EXPECTED_ROWS
) -> DataFrame:
    """Return each file's size in MiB, its row count excluding the header, and whether that exceeds ``min_rows``."""
    file_stats = lines.groupBy("file_name").agg(
        (F.sum(octet_length("line") + 1) / _MIB).alias("size_mib"),
        (count("*") - 1).alias("row_count"),
    )
    return file_stats.withColumn("looks_good", looks_good(min_rows))


def delivered_months(files: DataFrame, name_col: str, extension: str) -> DataFrame:
    """Return the distinct ``feed``, ``year`` and ``month`` parsed from the valid file names in ``name_col``."""
    valid_names = files.select(name_col).filter(is_delivery(name_col, extension))
    parsed = valid_names.withColumns(
        {
            "feed": extract_feed(name_col, extension),
            **extract_delivery_period(name_col, extension),
        }
    )
    return parsed.drop(name_col).distinct()


def requested_months(feeds: DataFrame, year: int, months: Sequence[int]) -> DataFrame:
    """Return one row per distinct ``feed`` and requested month."""
    month = explode(lit(list(months)).cast("array<int>"))
    return (
        feeds.select("feed")
        .distinct()
        .withColumn("year", lit(year))
        .withColumn("month", month)
    )


def pending_months(requested: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the rows of ``requested`` that have no match in ``delivered``."""
    return requested.join(delivered, requested.columns, "left_anti")


def is_in_deliveries(
    deliveries: Iterable[tuple],
    year: ColumnOrName = "year",
    month: ColumnOrName = "month",
) -> Column:
    """Build a predicate matching the given (year, month) pairs. It supports partition and row group pruning."""
    months_by_year = defaultdict(list)
    for delivery in deliveries:
        months_by_year[delivery[0]].append(delivery[1])
    predicates = (
        (as_column(year) == year_value) & as_column(month).isin(months)
        for year_value, months in months_by_year.items()
    )
    return any_of(list(predicates))


def find_changed_deliveries(scan: DataFrame, log: DataFrame) -> dict[tuple, str]:
    """Return the current ``fingerprint`` of each scanned delivery that is new or differs from the log.

    A fingerprint hashes the name, size, modification time and delivery row count of each source file, so adding
    or replacing a file changes it. Only the year and month columns are read. Each delivery is compared with its
    latest ``step`` in the log. There is one delivery per month, so the result is safe to collect to the driver.
    """
    file_hash = xxhash64(
        "_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time"
    )
    files = (
        scan.select(*DELIVERY_KEY, file_hash.alias("file"))
        .groupBy(*DELIVERY_KEY, "file")
        .count()
    )
    current = files.groupBy(*DELIVERY_KEY).agg(
        F.hex(bit_xor(xxhash64("file", "count"))).alias("fingerprint")
    )
    logged = log.groupBy(*DELIVERY_KEY).agg(
        max_by("fingerprint", "step").alias("fingerprint")
    )
    changed = current.join(logged, current.columns, "left_anti")
    return {
        (year, month): fingerprint for year, month, fingerprint in changed.collect()
    }


def lookup_fingerprint(fingerprints: Mapping[tuple, str]) -> Column:
    """Look up the fingerprint of each row's delivery, returning null if there is none."""
    by_period = {
        f"{year}/{month}": fingerprint
        for (year, month), fingerprint in fingerprints.items()
    }
    return try_element_at(
        from_json(lit(json.dumps(by_period)), "map<string,string>"),
        concat_ws("/", *DELIVERY_KEY),
    )
