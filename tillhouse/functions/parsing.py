"""Strict string parsers. Each returns null for invalid input and never raises.

Spark's built-in casts are lenient (they accept '2024-3' as a date and 'y' as a boolean), so the
input format is validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

DIGITS_PATTERN = r"[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
JSON_NUMBER_PATTERN = DECIMAL_PATTERN + r"([eE][-+]?[0-9]{1,3})?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# A single RFC 4180 field. Possessive quantifiers prevent a regex stack overflow on long fields.
CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_SENTINEL = "_end_of_record"

# An unquoted JSON value that exceeds double precision. The scan pattern also captures the
# preceding text.
LONG_DECIMAL_PATTERN = (
    r"(?=-?[0-9.]{16})-?(?:0|[1-9][0-9]*+)\.[0-9]++(?:[eE][-+]?[0-9]++)?"
)
LONG_DECIMAL_SCAN_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+{LONG_DECIMAL_PATTERN}))*+:\s*+)({LONG_DECIMAL_PATTERN})'


def trim_to_null(text: Column) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return empty_to_null(F.trim(text))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def parse_count(text: Column, maximum: int) -> Column:
    """Parse a digits-only string as an integer from 0 to `maximum`."""
    number = _null_unless_matches(text, DIGITS_PATTERN).try_cast("bigint")
    return F.when(number <= maximum, number)


def parse_decimal(
    text: Column, data_type: DataType, pattern: str = DECIMAL_PATTERN
) -> Column:
    """Parse a number that fits `data_type` after rounding half away from zero."""
    return _null_unless_matches(text, pattern).try_cast(data_type)


def parse_boolean(text: Column) -> Column:
    """Parse true, false, 1 or 0 as a boolean (case-insensitive)."""
    return _null_unless_matches(text, "(?i:true|false|1|0)").try_cast("boolean")


def parse_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return _null_unless_matches(text, DATE_PATTERN).try_cast("date")


def parse_utc_time(text: Column) -> Column:
    """Parse a valid UTC timestamp in yyyy-MM-dd HH:mm:ss format."""
    return F.concat(
        _null_unless_matches(text, f"{DATE_PATTERN} {TIME_PATTERN}"), F.lit("Z")
    ).try_cast("timestamp")


def parse_csv_fields(line: Column, field_count: int) -> Column:
    """Split a CSV record into unquoted fields; return null on bad quoting or wrong field count."""
    record = _null_unless_matches(
        F.concat(line, F.lit(",")), f"(?:(?:{CSV_FIELD_PATTERN}),){{{field_count}}}"
    )
    return F.transform(
        F.regexp_extract_all(record, F.lit(f"({CSV_FIELD_PATTERN}),")), _unquote
    )


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse `text` using `schema`, returning null unless it is exactly one complete JSON object.

    `from_json` ignores trailing content after the first object. To detect it, the text is parsed
    as the first element of an array whose second element must be our sentinel. The sentinel
    contains a hash of the text, so the input can't spoof it.
    """
    element_schema = StructType([*schema, StructField(END_SENTINEL, StringType())])
    sentinel = F.xxhash64(text).cast("string")
    prefix = F.lit(f',{{"{END_SENTINEL}":"')
    suffix = F.lit('"}]')
    wrapped = F.concat(F.lit("["), _quote_long_decimals(text), prefix, sentinel, suffix)
    parsed = F.from_json(wrapped, ArrayType(element_schema), STRICT_JSON_OPTIONS)

    def get_first_if_complete(elements: Column) -> Column:
        is_complete = (F.size(elements) == 2) & (
            F.get(elements, 1)[END_SENTINEL] == sentinel
        )
        return F.when(is_complete, F.get(elements, 0))

    # Bind the array to a lambda variable so the JSON is parsed once rather than per reference.
    return F.transform(F.array(parsed), get_first_if_complete)[0]


def _quote_long_decimals(json: Column) -> Column:
    """Quote numbers that would lose precision when `from_json` reads them as doubles."""
    quoted = F.regexp_replace(json, LONG_DECIMAL_SCAN_PATTERN, '$1"$2"')
    return F.when(json.rlike("[0-9.]{16}"), quoted).otherwise(json)


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
