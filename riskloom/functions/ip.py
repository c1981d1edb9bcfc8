"""Dotted IPv4 text to its 32-bit integer value.

An address is valid when it has exactly four dot-separated parts and each part,
ignoring white space around it, is an optional sign followed by ASCII digits
whose value lies in 0..255.  Leading zeros are read as decimal.  Plain numbers
such as ``'16777216.0'``, IPv6 text, junk and empty text are invalid and give
NULL.

The check is one regular expression, so a value is
parsed with plain string functions inside whole-stage codegen: no Python UDF
and no higher-order array function.  The expression also checks the values of the parts. The
generated code then cuts each part only once and stays small enough for the JVM to compile.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space allowed around each part: space, tab, newline, carriage return,
# form feed and vertical tab.
_WS = "[ \\t\\n\\r\\f\\x0B]*"
_PART = _WS + "([+-]?[0-9]+)" + _WS
IPV4_TEXT_PATTERN = "^" + "\\.".join([_PART] * 4) + "$"

# A part in 0..255; a negative one can only be zero.
_OCTET = _WS + "(?:[+]?0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})|-0+)" + _WS
_ADDRESS_PATTERN = "^" + "\\.".join([_OCTET] * 4) + "$"

_PLACE = [16777216, 65536, 256, 1]


_WS_CHARS = " \t\n\r\f\x0b"


def _octets(text: Column) -> list[Column]:
    parts = [F.substring_index(F.substring_index(text, ".", i + 1), ".", -1) for i in range(4)]
    return [F.btrim(part, F.lit(_WS_CHARS)).try_cast("bigint") for part in parts]


def ipv4_to_int(text: Column | str) -> Column:
    """Integer value of a dotted IPv4 address, NULL when the text is invalid.

    One regular-expression match decides whether it is valid; the parts are then cut
    at the dots and trimmed, so a row costs one regex evaluation.
    """
    if isinstance(text, str):
        text = F.col(text)
    value = sum((octet * F.lit(place) for octet, place in zip(_octets(text), _PLACE)), F.lit(0))
    return F.when(text.rlike(_ADDRESS_PATTERN), value).cast("bigint")


def ipv4_is_valid(text: Column | str) -> Column:
    """True when the text is a valid dotted IPv4 address (NULL text is False)."""
    return ipv4_to_int(text).isNotNull()
