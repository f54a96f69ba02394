"""JSON messages as Spark variants.

A message is parsed once with ``try_parse_json`` (null when the text is not
JSON: cut short, single quotes, unquoted NaN or Infinity).  With the session
setting applied by :func:`vatio.config.prepare_session` a repeated key keeps
its last value, and text after a complete value is ignored.

Typing never trusts Spark's loose variant casts (``1`` would become ``true``
and ``true`` would become ``1.0``): every field is checked against its JSON
type with ``schema_of_variant`` first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vatio.functions.text import strip_ws

# A string field that holds a number: digits with an optional dot and
# exponent, optionally suffixed d or f, or NaN / Infinity; surrounding white
# space is allowed.
NUMBER_TEXT = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?|NaN|[+-]?Infinity)\s*$"

# Text accepted for the panel flag inside a message, after trimming and
# lower-casing.
FLAG_TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FLAG_FALSE_WORDS = ["false", "f", "no", "n", "0"]


def parse(text: Column) -> Column:
    """JSON text to VARIANT; null when the text is null or not JSON."""
    return F.try_parse_json(text)


def json_type(v: Column) -> Column:
    """Top-level type of a variant as ``schema_of_variant`` spells it:
    OBJECT<..>, ARRAY<..>, STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN or
    VOID (JSON null).  Scalars are compared whole; a field value only needs
    the scalar names, so no pattern matching is spent on it."""
    return F.schema_of_variant(v)


def is_number_type(t: Column) -> Column:
    return (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL")


def as_object(v: Column) -> Column:
    """The top-level object as MAP<STRING, VARIANT>; null for other values."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def kind(v: Column) -> Column:
    """object, array, string, number, boolean or null for a parsed value."""
    t = json_type(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .otherwise("number")
    )


def field(v: Column, key: str) -> Column:
    """The value under a top-level key as VARIANT (a JSON null stays a
    variant null); SQL NULL when the key is absent or ``v`` is no object."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def _strip_decimal_zeros(text: Column) -> Column:
    """Decimal text without the zeros that end its fraction, or without an empty fraction."""
    return F.regexp_replace(text, r"\.0*$|(\..*?)0+$", "$1")


def type_text(fv: Column, t: Column) -> Column:
    """House id typing: any scalar becomes text.  Strings stay as sent,
    numbers become their shortest integer or decimal text (7 and 7.0 give
    "7"), booleans give true or false.  Null for arrays and objects."""
    as_string = F.try_variant_get(fv, "$", "string")
    as_double = F.try_variant_get(fv, "$", "double")
    # Exponent-form numbers arrive as doubles: write them out in plain
    # decimals (1e3 -> "1000", 1.5e-7 -> "0.00000015", 1e20 -> all digits).
    # A width that would round the number is passed over.
    widths = [as_double.try_cast(f"decimal(38,{scale})") for scale in (18, 37, 0)]
    plain = F.coalesce(*[F.when(d.cast("double") == as_double, d.cast("string")) for d in widths])
    double_text = F.coalesce(_strip_decimal_zeros(plain), as_double.cast("string"))
    return (
        F.when(t == "DOUBLE", double_text)
        .when((t == "STRING") | (t == "BOOLEAN") | is_number_type(t), as_string)
    )


def type_text_ok(t: Column) -> Column:
    return (t == "VOID") | (t == "STRING") | (t == "BOOLEAN") | is_number_type(t)


def type_double(fv: Column, t: Column) -> Column:
    """Measurement typing: JSON numbers, or strings holding a number."""
    s = F.try_variant_get(fv, "$", "string")
    # Spark's string-to-double cast trims surrounding white space itself.
    text_number = F.when(s.rlike(NUMBER_TEXT), s.try_cast("double"))
    return (
        F.when(is_number_type(t), F.try_variant_get(fv, "$", "double"))
        .when(t == "STRING", text_number)
    )


def type_double_ok(t: Column, typed: Column) -> Column:
    return (t == "VOID") | typed.isNotNull()


def type_flag(fv: Column, t: Column) -> Column:
    """Panel flag typing: JSON booleans, or strings true/false, t/f, yes/no,
    y/n, 1/0 in any case, trimmed."""
    word = F.lower(strip_ws(F.try_variant_get(fv, "$", "string")))
    text_flag = (
        F.when(word.isin(*FLAG_TRUE_WORDS), F.lit(True))
        .when(word.isin(*FLAG_FALSE_WORDS), F.lit(False))
    )
    return (
        F.when(t == "BOOLEAN", F.try_variant_get(fv, "$", "boolean"))
        .when(t == "STRING", text_flag)
    )


def type_flag_ok(t: Column, typed: Column) -> Column:
    return (t == "VOID") | typed.isNotNull()


def to_json_text(v: Column) -> Column:
    """A variant written back as compact JSON text."""
    return F.to_json(v)
