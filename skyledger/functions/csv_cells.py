"""Parse and type-check lines of the monthly CSV feed, entirely in the JVM.

Spark's CSV parser is fast but too lenient for the feed: it accepts ``NaN`` and padded numbers. It also rejects
integers written as ``2.00``. A single regex therefore selects the *fast path* lines that the parser is guaranteed
to read correctly. The few remaining lines are first normalized cell by cell, with invalid values left empty.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    concat,
    from_csv,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StringType, StructField, StructType

from skyledger.functions import ColumnOrName, as_column, string_array_literal

DIALECT = {"quote": '"', "escape": '"'}

# A well-formed line has a trailing comma, which produces an extra empty cell.
TRAILING_CELL = "trailing_cell"

# Valid format for each type. The capture group is the part to cast; the cast validates ranges and calendar dates.
_VALID_VALUE_PATTERNS = {
    "double": r"^(-?\d+(?:\.\d+)?)\z",
    "int": r"^(-?\d+)(?:\.0+)?\z",
    "bigint": r"^(-?\d+)(?:\.0+)?\z",
    "date": r"^(?!0000)(\d{4}-\d\d-\d\d)\z",
}

# Formats that need no further validation, such as integers too short to overflow and dates valid in every year.
_FAST_PATH_PATTERNS = {
    "double": r"-?\d++(?:\.\d++)?+",
    "int": r"-?\d{1,9}+",
    "bigint": r"-?\d{1,18}+",
    "date": r"[12]\d{3}-(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])",
}
_FAST_PATH_STRING_PATTERN = r'(?>"[^"\r\n]*+"|[^",\r\n]*+)'

_COMMA_AND_CELL = r',((?:[^",]++|"[^"]*+"?+)*+)'


def _type_names(schema: StructType) -> list[str]:
    return [field.dataType.simpleString() for field in schema]


def cast_cell_sql(cell: str, kind: str) -> str:
    """Build a SQL expression that casts the string ``cell`` to type ``kind``, yielding null for invalid values."""
    return (
        cell
        if kind == "string"
        else f"try_cast(regexp_extract({cell}, r'{_VALID_VALUE_PATTERNS[kind]}') AS {kind})"
    )


def split_cells(line: ColumnOrName) -> Column:
    """Split a line on commas outside quotes. Cells are unquoted but not trimmed, and empty cells become null."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(regexp_replace(cell, r'^"|"\z', ""), lit('""'), lit('"'))
        return when(
            ~cell.isin("", '""'), when(cell.startswith('"'), unescaped).otherwise(cell)
        )

    return transform(
        regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_CELL)), unquote
    )


def is_cell_possibly_missing(line: ColumnOrName, position: int) -> Column:
    """Return false only if the cell at a zero-based position is clearly non-empty. Much cheaper than ``split_cells``."""
    return ~as_column(line).rlike(
        rf'^(?:{_FAST_PATH_STRING_PATTERN},){{{position}}}"?\w'
    )


def _fast_path_cell_pattern(kind: str) -> str:
    return (
        _FAST_PATH_STRING_PATTERN
        if kind == "string"
        else f'(?>{_FAST_PATH_PATTERNS[kind]}|"(?:{_FAST_PATH_PATTERNS[kind]})?+"|)'
    )


def is_fast_path_eligible(line: ColumnOrName, schema: StructType) -> Column:
    """Check whether a line is well-formed and guaranteed to be read correctly by Spark's CSV parser."""
    return as_column(line).rlike(
        rf"^{','.join(map(_fast_path_cell_pattern, _type_names(schema)))},\z"
    )


def _normalize_cell(cell: Column, kind: Column) -> Column:
    """Rewrite a cell so that Spark's CSV parser reads it correctly. Empty or invalid cells become null."""
    normalized = when(
        kind == "string", concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
    )
    for type_name, pattern in _VALID_VALUE_PATTERNS.items():
        normalized = normalized.when(
            kind == type_name,
            regexp_extract(cell, pattern, 1).try_cast(type_name).cast("string"),
        )
    return normalized


def _type_names_array(schema: StructType) -> Column:
    return string_array_literal([*_type_names(schema), "string"])


def has_schema_mismatch(line: ColumnOrName, schema: StructType) -> Column:
    """Check for a wrong cell count (schema plus trailing cell) or a non-empty cell invalid for its type. Slow."""
    cells = split_cells(line)
    type_names = _type_names_array(schema)
    invalid_flags = zip_with(
        cells,
        type_names,
        lambda cell, kind: cell.isNotNull() & _normalize_cell(cell, kind).isNull(),
    )
    return (size(cells) != len(schema) + 1) | array_contains(invalid_flags, True)


def parse_line(
    line: ColumnOrName, schema: StructType, known_fast_path: Column | bool = False
) -> Column:
    """Parse a line into a struct of the schema's columns. Missing, empty and invalid cells become null."""
    normalized = array_join(
        zip_with(split_cells(line), _type_names_array(schema), _normalize_cell), ",", ""
    )
    csv_schema = StructType([*schema, StructField(TRAILING_CELL, StringType())])
    csv_line = when(
        lit(known_fast_path) | is_fast_path_eligible(line, schema), as_column(line)
    ).otherwise(normalized)
    return from_csv(csv_line, csv_schema.simpleString(), DIALECT)
