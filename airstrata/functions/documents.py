"""Extract fields from the feed's JSON documents."""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from airstrata.functions.base import ColumnOrName

# Matches an unquoted number that is the value of a key. A quote that follows a word character
# always closes a string, so this can't match inside one.
_BARE_NUMBER = (
    r'"(?<=\w")\s*+:\s*+(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=[\s,}])'
)

# Maps a JSON value's first character to its type. Any other character starts a number.
_JSON_TYPES = {
    '"': "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make the session's variant parser keep a duplicate key's last value, as ``from_json`` does."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def quote_numbers(json: ColumnOrName) -> Column:
    """Quote the document's numeric field values to preserve their original formatting.

    Spark's parsers normalize numbers (12.50 becomes 12.5, 1e2 becomes 100.0), while the
    silver layer compares values as the feed wrote them.
    """
    return F.regexp_replace(json, _BARE_NUMBER, '":"$1"')


def records(json: ColumnOrName, fields: Sequence[str]) -> Column:
    """Parse the ``records`` array into structs of strings, or null if there is no such array.

    Only the given fields are materialized. ``from_json`` can't parse non-object elements,
    so such documents fall back to slower variant parsing, which returns those elements as null.
    """
    fields_ddl = ", ".join(f"{field}: STRING" for field in fields)
    array_type = f"ARRAY<STRUCT<{fields_ddl}>>"
    fast_path = F.from_json(json, f"records {array_type}")["records"]
    fallback = F.try_variant_get(F.try_parse_json(json), "$.records", array_type)
    return F.coalesce(fast_path, fallback)


def parse_records_verbatim(json: ColumnOrName, fields: Sequence[str]) -> Column:
    """Parse like ``records``, preserving the original formatting of numbers."""
    return records(quote_numbers(json), fields)


def record_count(json: ColumnOrName) -> Column:
    """Return the length of the ``records`` array, or 0 if there is no such array."""
    return F.coalesce(F.array_size(records(json, ["pollutant_id"])), F.lit(0)).cast(
        "long"
    )


def parse_with_sentinel(json: ColumnOrName, sentinel: ColumnOrName) -> Column:
    """Parse ``[document, sentinel]`` as a variant, returning null if it is invalid JSON.

    Spark stops parsing after the first value, and so accepts trailing text. Wrapping the
    document in an array forces it to parse the rest; see ``is_single_json_object``.
    """
    return F.try_parse_json(
        F.concat(F.lit("["), json, F.lit(',"'), sentinel, F.lit('"]'))
    )


def is_single_json_object(
    wrapped: ColumnOrName, json: ColumnOrName, sentinel: ColumnOrName
) -> Column:
    """Check that ``json`` is a single JSON object surrounded only by whitespace.

    ``wrapped`` is the result of ``parse_with_sentinel``. The sentinel must be a string that
    the document can't contain, such as its own checksum.
    """
    sentinel_matches = F.equal_null(
        F.try_variant_get(wrapped, "$[1]", "string"), sentinel
    )
    return sentinel_matches & F.rlike(json, F.lit(r"\A\s*\{"))


def json_type(variant: ColumnOrName) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    type_map = F.create_map(
        *(F.lit(part) for entry in _JSON_TYPES.items() for part in entry)
    )
    first_character = F.substring(F.to_json(variant), 1, 1)
    return F.coalesce(F.try_element_at(type_map, first_character), F.lit("number"))
