"""Strict and lenient JSON parsing expressions that run entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    replace,
    rint,
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegralType, StructType

from garoa.functions import ColumnOrName, as_column

# Spark's JSON parser accepts single quotes and NaN by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_ZERO_PATTERN = r"-?0(\.0+)?([eE][+-]?[0-9]+)?"
_EMPTY_VALUE_PATTERN = rf'\A{_WHITESPACE_PATTERN}(\{{{_WHITESPACE_PATTERN}\}}|\[{_WHITESPACE_PATTERN}\]|null|false|""|{_ZERO_PATTERN}){_WHITESPACE_PATTERN}\z'
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_INTEGER_PATTERN = r"\A(-?[0-9]+)(\.0+)?\z"


def is_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one valid JSON value. Never returns null.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text
    is wrapped in an array with its own hash appended as a sentinel. The sentinel is parsed as the
    second element only if exactly one complete value precedes it.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    return get(from_json(wrapped, "array<string>", STRICT_JSON_OPTIONS), 1).eqNullSafe(
        sentinel
    )


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one valid JSON object."""
    return as_column(text).rlike(rf"\A{_WHITESPACE_PATTERN}\{{") & is_json(text)


def is_empty_json(text: ColumnOrName) -> Column:
    """Check whether the text is an empty or falsy JSON value: {}, [], null, 0, false or ""."""
    return as_column(text).rlike(_EMPTY_VALUE_PATTERN)


def remove_line_breaks(text: ColumnOrName) -> Column:
    """Remove line breaks. This is safe for valid JSON, where they only occur between tokens."""
    return replace(replace(text, lit("\n")), lit("\r"))


def json_number(value: Column) -> Column:
    """Cast a variant to double if it holds a JSON number, otherwise return null."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))


def get_variant_field(value: ColumnOrName, key: str) -> Column:
    """Return field ``key`` as a variant, or null if it is missing or ``value`` is not an object."""
    return try_variant_get(value, f'$["{key}"]', "variant")


def try_cast_variant(value: Column, data_type: DataType) -> Column:
    """Recursively cast a variant to ``data_type``, with null for each value that cannot be cast.

    Numeric types accept plain decimal strings, and integer types accept a zero fractional part.
    Values are never rounded or truncated to fit.
    """
    if isinstance(data_type, StructType):
        return struct(
            *(
                try_cast_variant(get_variant_field(value, f.name), f.dataType).alias(
                    f.name
                )
                for f in data_type
            )
        )
    if isinstance(data_type, ArrayType):
        elements = value.try_cast("array<variant>")
        return transform(
            elements, lambda element: try_cast_variant(element, data_type.elementType)
        )

    text = value.try_cast("string")
    if not isinstance(data_type, DoubleType | IntegralType):
        return text
    # JSON numbers with an exponent are stored as doubles; all others cast to plain decimal strings.
    has_exponent = schema_of_variant(value) == "DOUBLE"
    number = text.try_cast("double")
    if isinstance(data_type, DoubleType):
        return when(has_exponent | text.rlike(_DECIMAL_PATTERN), number)
    digits = regexp_extract(text, _INTEGER_PATTERN, 1)
    is_integral_double = has_exponent & (number == rint(number))
    return when(is_integral_double, number.try_cast(data_type)).otherwise(
        digits.try_cast(data_type)
    )
