"""Expressions that repair, unwrap and parse event payloads.

Payloads arrive as JSON-like text, usually wrapped in two layers of braces and
often written with typographic quotes. The repair and parse are plain Spark
expressions, so they run inside whole-stage code generation and the JSON is
parsed once per row however many keys are read from it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

# The left and right curly double quotes (U+201C, U+201D); each becomes '"'.
CURLY_DOUBLE_QUOTES = "“”"
PLAIN_DOUBLE_QUOTES = '""'

# Text strictly between the first '{' and the last '}' after it, across lines.
UNWRAP_PATTERN = r"(?s)\{(.*)\}"

ATTRIBUTE_MAP_TYPE = MapType(StringType(), StringType())

# Strict JSON: no single-quoted strings, no NaN or Infinity literals.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
}


def repair_quotes(text: Column) -> Column:
    """Replace curly double quotes with plain ones; NULL and '' are kept."""
    return F.translate(text, CURLY_DOUBLE_QUOTES, PLAIN_DOUBLE_QUOTES)


def unwrap_braces(text: Column) -> Column:
    """Remove exactly one brace layer: ``{{...}}`` becomes ``{...}``.

    Text without a '{' followed later by a '}' gives ''; NULL stays NULL.
    """
    return F.regexp_extract(text, UNWRAP_PATTERN, 1)


def parse_attributes(payload: Column) -> Column:
    """Parse an unwrapped payload into a string map.

    The payload must start, after white space, with a complete JSON object;
    text after that object is ignored. Anything else gives NULL, never an
    error, so one bad event cannot stop a job.
    """
    return F.from_json(payload, ATTRIBUTE_MAP_TYPE, JSON_OPTIONS)


def map_entries(attributes: Column) -> Column:
    """``(key, value)`` structs of a map; a key that the payload repeats comes once, with its first value."""
    keys = F.array_distinct(F.map_keys(attributes))
    return F.transform(keys, lambda key: F.struct(key.alias("key"), attributes[key].alias("value")))


def attribute_map(raw: Column) -> Column:
    """Raw payload text to its attribute map: repair, unwrap, parse."""
    return parse_attributes(unwrap_braces(repair_quotes(raw)))
