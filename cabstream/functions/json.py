"""Typed fields from JSON payloads, done JVM-side.

A payload is accepted only when it is exactly one JSON object (surrounding
white space allowed). Keys match column names case-insensitively; a missing
key, a JSON null or a value of the wrong JSON type makes only that field null.
Where a key repeats, its last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabstream.functions.time import epoch_ms_to_ntz

JSON_WHITESPACE = " \t\n\r"
INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
FLOAT_KINDS = ("DOUBLE", "FLOAT")
# Standard JSON only.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def utf8_text(value: Column) -> Column:
    """Bytes as text, with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def trimmed_text(text: Column) -> Column:
    return F.btrim(text, F.lit(JSON_WHITESPACE))


def plain_object_pattern(types: dict[str, T.DataType]) -> str:
    """A pattern for compact objects whose values already have the right JSON type.

    ``types`` gives the type of each key. Whole numbers have at most 18 digits
    and measures at most 14 before the point, so none is out of range. Such an
    object needs no other check, and one typed parse reads it.
    """
    kinds: dict[str, list[str]] = {}
    for key, dtype in types.items():
        value = {T.LongType: r"-?(?:0|[1-9][0-9]{0,17})", T.StringType: r'"[^"\\\x00-\x1f]*+"'}.get(
            type(dtype), r"-?(?:0|[1-9][0-9]{0,13})(?:\.[0-9]{1,20})?")
        kinds.setdefault(value, []).append(key)
    pairs = "|".join(f'"(?:{"|".join(keys)})":(?:null|{value})' for value, keys in kinds.items())
    return rf"^\{{(?:(?:{pairs})(?:,(?=\")|(?=\}}\z)))*+\}}\z"


def is_one_object(trimmed: Column) -> Column:
    """True when the trimmed text is exactly one JSON object and nothing else.

    The JSON parser stops after the first complete value, so ``{..}{..}``
    would pass a plain parse. Wrapped in brackets the text must parse as an
    array of exactly one element; an unmatched ``]`` could close that array
    early, so text holding a ``]`` must also parse as the value of an object.
    """
    as_array = F.from_json(F.concat(F.lit("["), trimmed, F.lit("]")), "array<string>", STRICT)
    as_member = F.from_json(F.concat(F.lit('{"_":'), trimmed, F.lit("}")), "map<string,string>", STRICT)
    closed = ~trimmed.contains("]") | (F.size(as_member) == 1)
    return F.coalesce(trimmed.startswith("{") & trimmed.endswith("}") & (F.size(as_array) == 1) & closed, F.lit(False))


def json_object(trimmed: Column) -> Column:
    """The object as map<string, variant>; the text must be exactly one JSON object. Null if an object in it repeats a key."""
    return F.from_json(trimmed, "map<string,variant>", STRICT)


def field(obj: Column, name: str) -> Column:
    """The variant under the last key that equals ``name`` ignoring case."""
    return F.try_element_at(F.map_values(F.map_filter(obj, lambda k, _v: F.lower(k) == F.lit(name.lower()))), F.lit(-1))


def kind_of(x: Column) -> Column:
    """The JSON type of a variant, such as BIGINT, DOUBLE, DECIMAL(4,2) or STRING."""
    return F.schema_of_variant(x)


def as_bigint(x: Column, kind: Column) -> Column:
    """A JSON number with an integral value, as bigint; anything else is null."""
    exact = F.try_variant_get(x, "$", "decimal(38,18)")
    as_double = F.try_variant_get(x, "$", "double")
    return (
        F.when(kind.isin(*INTEGER_KINDS), F.try_variant_get(x, "$", "bigint"))
        .when(kind.startswith("DECIMAL(") & (exact % 1 == 0), exact.try_cast("bigint"))
        .when(kind.isin(*FLOAT_KINDS) & (as_double % 1 == 0), as_double.try_cast("bigint"))
    )


def as_decimal(x: Column, kind: Column, dtype: T.DecimalType) -> Column:
    """Any JSON number, rounded half away from zero to the scale; null if it does not fit."""
    numeric = kind.isin(*INTEGER_KINDS, *FLOAT_KINDS) | kind.startswith("DECIMAL(")
    return F.when(numeric, F.try_variant_get(x, "$", dtype.simpleString()))


def as_string(x: Column, kind: Column) -> Column:
    """A JSON string exactly; other JSON types are null."""
    return F.when(kind == F.lit("STRING"), F.try_variant_get(x, "$", "string"))


def typed(x: Column, kind: Column, dtype: T.DataType) -> Column:
    """The variant ``x`` of JSON type ``kind`` as ``dtype``, or null when it does not convert."""
    if isinstance(dtype, T.LongType):
        return as_bigint(x, kind)
    if isinstance(dtype, T.DecimalType):
        return as_decimal(x, kind, dtype)
    if isinstance(dtype, T.StringType):
        return as_string(x, kind)
    if isinstance(dtype, T.TimestampNTZType):
        return epoch_ms_to_ntz(as_bigint(x, kind))
    raise TypeError(f"no JSON conversion for {dtype}")
