"""Strict JSON parsing.

Spark's JSON functions are permissive: they accept single quotes, NaN, trailing text and an object
in place of an array. Labels must not be printed from such input, so it is treated as malformed.
"""

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Random keys prevent the input from forging the end of its envelope.
_BODY, _END = token_hex(8), token_hex(8)


def parse_strict(text: ColumnOrName, schema: str) -> Column:
    """Parse ``text`` as exactly one JSON value matching ``schema``, or return null."""
    # Wrap the input in an envelope to force the parser to read any trailing text.
    # Input that escapes the envelope either adds a map entry or drops the end sentinel.
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_BODY}":{{"{_BODY}":['), text, F.lit(f'],"{_END}":[]}}}}')
        ),
        f"`{_BODY}` map<string, array<{schema}>>, error string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        entries = parsed[_BODY]
        is_valid = (
            parsed["error"].isNull()
            & (F.size(entries) == 2)
            & entries[_END].isNotNull()
        )
        return F.when(is_valid & (F.size(entries[_BODY]) == 1), entries[_BODY][0])

    return let(envelope, unwrap)


def is_json(text: ColumnOrName) -> Column:
    """Check whether ``text`` is a single well-formed JSON value of any type."""
    return parse_strict(text, "string").isNotNull() | (
        F.btrim(text, F.lit(" \t\r\n")) == "null"
    )


def json_text(document: ColumnOrName, *path: str) -> Column:
    """Extract the value at a key path as a string; null if missing, JSON null or malformed."""
    schema = "string"
    for key in reversed(path):
        schema = f"struct<`{key}`: {schema}>"
    value = parse_strict(document, schema)
    for key in path:
        value = value[key]
    return value
