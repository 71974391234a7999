"""User upload lines as CSV, parsed and written with built-in expressions.

Fields are separated by commas; a field may be wrapped in double quotes, in
which case it may hold commas and a doubled quote stands for one quote.
"""

from pyspark.sql import Column, functions as F

# Possessive quantifiers: no backtracking, so a field of any length needs no stack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# A quote inside a field that doesn't start with one is an ordinary character.
_BARE = r'(?:[^",][^,]*+)?+'
_FIELD = f"(?:{_QUOTED}|{_BARE})"
WELL_FORMED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
# Every field is preceded by a comma once one is prepended to the line, so
# each match is non-empty and empty fields are never skipped.
_ONE_FIELD = f",({_QUOTED}|{_BARE})"


def strip_one_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def well_formed(line: Column) -> Column:
    """True when every quote that opens a field is closed at the field's end."""
    return line.rlike(WELL_FORMED)


def fields(line: Column) -> Column:
    """Array of unquoted field values of a well-formed line."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_ONE_FIELD), 1)
    return F.transform(
        raw,
        lambda x: F.when(
            x.startswith('"'),
            F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(x),
    )


def quote(value: Column) -> Column:
    """CSV text of one field: quoted when it holds a comma, a quote or a line break."""
    needs = value.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(value)


def join_fields(*values: Column) -> Column:
    return F.concat_ws(",", *[quote(v) for v in values])
