"""Binary call frame codec as column expressions.

A frame is 16 bytes of big-endian user id, one method byte (1-4), then the
request path as UTF-8. The API version is not in the frame; it is the name
of the topic the frame was read from.
"""

from pyspark.sql import Column, functions as F

from callwire.schemas import METHOD_CODES

REPLACEMENT = "\ufffd"


def uuid_from_bytes(raw: Column) -> Column:
    """Lower-case 8-4-4-4-12 text of the first 16 bytes."""
    h = F.lower(F.hex(F.substring(raw, 1, 16)))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def method_hex(raw: Column) -> Column:
    """Byte 16 of the frame as two upper-case hex digits, '' when the frame is shorter."""
    return F.hex(F.substring(raw, 17, 1))


METHOD_HEX = {f"{code:02X}": name for code, name in METHOD_CODES.items()}


def method_name(code_hex: Column) -> Column:
    out = None
    for code, name in METHOD_HEX.items():
        out = F.when(code_hex == code, F.lit(name)) if out is None else out.when(code_hex == code, F.lit(name))
    return out


def path_bytes(raw: Column) -> Column:
    """Bytes 17 onward, possibly empty."""
    return F.substring(raw, 18, 2147483647)


def utf8_text(raw: Column) -> Column:
    """Decode bytes as UTF-8, each run of invalid bytes becoming one U+FFFD; valid text stays as it is."""
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(collapse_replacements(F.make_valid_utf8(text)))


def collapse_replacements(text: Column) -> Column:
    """Collapse runs of U+FFFD into one, so decoders that split bad bytes differently agree."""
    return F.when(F.instr(text, REPLACEMENT) > 0,
                  F.regexp_replace(text, REPLACEMENT + "+", REPLACEMENT)).otherwise(text)


def frame_error(raw: Column, code_hex: Column) -> Column:
    """First failing check of a frame, or null for a valid one."""
    n = F.octet_length(raw)
    return (F.when(raw.isNull(), F.lit("null_payload"))
            .when(n < 16, F.lit("short_user_id"))
            .when(n == 16, F.lit("missing_method"))
            .when(~code_hex.isin(*METHOD_HEX), F.lit("unknown_method")))


def encode_frame(user_id: Column, method: Column, path: Column) -> Column:
    """Inverse of decoding: id bytes, method byte, UTF-8 path."""
    code = None
    for number, name in METHOD_CODES.items():
        code = (F.when(method == name, F.lit(number)) if code is None
                else code.when(method == name, F.lit(number)))
    return F.concat(
        F.unhex(F.regexp_replace(user_id, "-", "")),
        F.unhex(F.lpad(F.hex(code), 2, "0")),
        F.encode(path, "UTF-8"),
    )
