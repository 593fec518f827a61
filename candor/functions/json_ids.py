"""JSON-typed IDs.

The ledger stores each candidate ID as JSON text (``"9f1c..."`` with its quotes), and replies carry
IDs as JSON values of any type. These helpers decode and encode them with Spark's VARIANT type, so
escapes are undone exactly and nothing is trimmed, split or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's insignificant white space: space, tab, line feed and carriage return.
_JSON_SPACE = r"^[ \t\n\r]+|[ \t\n\r]+$"
# A quoted string without escapes or control characters needs no parser: its value is what stands between the quotes.
_PLAIN_STRING = r'^"[^"\\\x00-\x1F]*"\z'
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def variant_type(v: Column) -> Column:
    """The top-level type name of a VARIANT value: STRING, BIGINT, OBJECT, ARRAY, VOID, ..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def parse_json_text(text: Column | str) -> Column:
    """Text that is exactly one JSON value, as a variant; NULL for anything else.

    Spark's parser stops after the first value and ignores what follows. Text that also parses as the
    only element of a list and as an object's member has nothing after its value.
    """
    text = _col(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = listed.isNotNull() & member.isNotNull() & F.variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone, F.try_parse_json(text))


def is_number_type(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES, "DECIMAL", "FLOAT", "DOUBLE")


def decode_json_id(text: Column | str) -> Column:
    """Decode JSON text holding one ID.

    A JSON string gives its value, a JSON number gives the number's text, anything else (other
    types, ``null``, malformed text, SQL NULL) gives NULL.
    """
    text = _col(text)
    v = parse_json_text(text)
    t = variant_type(v)
    return (F.when(text.rlike(_PLAIN_STRING), F.substring(text, F.lit(2), F.length(text) - 2))
            .when(t == "STRING", F.variant_get(v, "$", "string"))
            .when(is_number_type(t), F.regexp_replace(text, _JSON_SPACE, "")))


def is_json_nonempty_string(text: Column | str) -> Column:
    """True when the text is JSON holding a non-empty string."""
    text = _col(text)
    v = parse_json_text(text)
    parsed = (variant_type(v) == "STRING") & (F.length(F.variant_get(v, "$", "string")) > 0)
    return F.when(text.rlike(_PLAIN_STRING), F.length(text) > 2).otherwise(F.coalesce(parsed, F.lit(False)))


def encode_json_id(value: Column | str) -> Column:
    """Write a plain ID as JSON string text, with standard escapes; NULL stays NULL."""
    return F.to_json(_col(value).cast("variant"))


def truthy_id(v: Column) -> Column:
    """An ID from a reply entry, as a string, when it is a non-empty string or a non-zero number.

    Absent, ``null``, ``""``, ``0``, ``false`` and other JSON values give NULL; the string ``"0"``
    is kept. Integers are written in decimal.
    """
    t = variant_type(v)
    as_string = F.variant_get(v, "$", "string")
    number_text = F.to_json(v)
    is_zero = F.try_variant_get(v, "$", "double") == F.lit(0.0)
    return (F.when((t == "STRING") & (F.length(as_string) > 0), as_string)
            .when(is_number_type(t) & ~F.coalesce(is_zero, F.lit(False)), number_text))
