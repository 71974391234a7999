"""JSON record checks as column expressions over Spark's Variant type.

`from_json` silently turns a number or an object into a string and a missing
field into null, so it cannot tell a wrong-kind field from a good one. Parsing
into a Variant keeps each value's JSON kind, which the checks below inspect.
"""

from pyspark.sql import Column, functions as F

from callwire.schemas import UUID_PATTERN

# The end of year 9999, the last that timestamps hold in every reader.
LAST_MILLISECOND = 253_402_300_799_999
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_object(text: Column) -> Column:
    """Variant of a JSON object, or null when the text is not one, or more than one.

    The parser stops after the first value. Inside brackets, whatever follows the object
    breaks the syntax or becomes a second element. Only text that closes the bracket itself could pass;
    where that is possible, the object must be valid inside braces too.
    """
    trimmed = F.trim(text, F.lit(" \t\r\n"))
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    inside = F.try_parse_json(F.concat(F.lit('{"o":'), text, F.lit("}"))).isNotNull()
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull() & (~text.rlike(r"\}\s*+\]") | inside)
    return F.when(trimmed.startswith("{") & alone, F.try_variant_get(listed, "$[0]", "variant"))


def field(obj: Column, path: str) -> Column:
    return F.try_variant_get(obj, path, "variant")


def kind(obj: Column, path: str) -> Column:
    """JSON kind of the value at path: STRING, BIGINT, OBJECT<...>, VOID for null; null if absent."""
    return F.schema_of_variant(field(obj, path))


def is_string(obj: Column, path: str) -> Column:
    return F.coalesce(kind(obj, path) == "STRING", F.lit(False))


def is_object(obj: Column, path: str) -> Column:
    return F.coalesce(kind(obj, path).startswith("OBJECT"), F.lit(False))


def is_absent_or_null(obj: Column, path: str) -> Column:
    k = kind(obj, path)
    return k.isNull() | (k == "VOID")


def string_at(obj: Column, path: str) -> Column:
    return F.try_variant_get(obj, path, "string")


def epoch_millis_at(obj: Column, path: str) -> Column:
    """An integer, or a string of digits, read as epoch milliseconds; null otherwise, and beyond year 9999."""
    k = kind(obj, path)
    as_int = F.try_variant_get(obj, path, "bigint")
    as_text = string_at(obj, path)
    millis = (F.when(k.isin(*INTEGER_KINDS), as_int)
              .when((k == "STRING") & as_text.rlike(r"\A[0-9]+\z"), as_text.try_cast("bigint")))
    return F.when(F.abs(millis) <= LAST_MILLISECOND, millis)


def is_uuid(text: Column) -> Column:
    return F.coalesce(text.rlike(UUID_PATTERN), F.lit(False))


def all_true(conditions) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c
    return out
