"""Column expressions. Each returns a native Spark ``Column`` (no Python UDFs)."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's ``str.split()`` treats as white space, as a Java regex
# class body: ASCII controls TAB..CR, the separators 0x1C..0x1F, space, NEL,
# NBSP, OGHAM SPACE MARK, EN QUAD..HAIR SPACE, LINE and PARAGRAPH SEPARATOR,
# NARROW NBSP, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITESPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
TOKEN_PATTERN = f"[^{WHITESPACE_CLASS}]+"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_visible_char(c: str | Column) -> Column:
    """True when the string holds a character above code 32; null gives false."""
    return F.coalesce(col_(c).rlike(r"[^\x00-\x20]"), F.lit(False))


def is_blank(c: str | Column) -> Column:
    """Null, or only characters at or below code 32."""
    return ~has_visible_char(c)


def blank_to_null(c: str | Column) -> Column:
    """Empty or white-space-only strings become null; others stay unchanged."""
    c = col_(c)
    return F.when(c.rlike(f"^[{WHITESPACE_CLASS}]*$"), F.lit(None).cast("string")).otherwise(c)


def nan_to_null(c: str | Column) -> Column:
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def strip_whitespace(c: str | Column) -> Column:
    """Removes leading and trailing Unicode white space (``F.trim`` strips spaces only)."""
    return F.regexp_replace(col_(c), f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")


def tokens(c: str | Column) -> Column:
    """Array of maximal runs of non-white-space characters; case and punctuation kept."""
    return F.regexp_extract_all(col_(c), F.lit(f"({TOKEN_PATTERN})"), 1)


def split_datetime(c: str | Column) -> tuple[Column, Column]:
    """``yyyyMMddHHmmss`` -> (``yyyyMMdd``, ``HHmmss``) as strings."""
    c = col_(c)
    return F.substring(c, 1, 8), F.substring(c, 9, 6)


def label_or_default(c: str | Column, default: int = 0) -> Column:
    return F.coalesce(col_(c), F.lit(default))


def hash_encode(c: str | Column) -> Column:
    """A string as one signed 32-bit number (Murmur3), used as a continuous feature."""
    return F.hash(col_(c))


def hex_id_to_number(c: str | Column) -> tuple[Column, Column]:
    """High and low unsigned 64-bit halves of a 1..32 digit hexadecimal id.

    Non-hex values give nulls. The full value can exceed ``DECIMAL(38,0)``, so
    it is returned as two ``DECIMAL(20,0)`` halves.
    """
    c = col_(c)
    valid = c.rlike(r"^[0-9A-Fa-f]{1,32}\z")
    padded = F.lpad(F.lower(c), 32, "0")
    hi = F.conv(F.substring(padded, 1, 16), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(padded, 17, 16), 16, 10).cast("decimal(20,0)")
    return F.when(valid, hi), F.when(valid, lo)


def map_values(c: str | Column, mapping: Mapping, strict: bool = True) -> Column:
    """Fixed dictionary lookup; with ``strict`` an unknown or null key fails the job."""
    c = col_(c)
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    looked_up = F.try_element_at(F.create_map(*pairs), c)
    if not strict:
        return looked_up
    message = F.concat(F.lit("value outside the fixed mapping: "), F.coalesce(c.cast("string"), F.lit("NULL")))
    return F.when(looked_up.isNull(), F.raise_error(message)).otherwise(looked_up)


def fixed_width_bin(c: str | Column, width: float, n_bins: int, fallback: Column | int) -> Column:
    """``min(floor(x / width), n_bins - 1)``; a null value takes ``fallback``."""
    c = col_(c)
    fallback = fallback if isinstance(fallback, Column) else F.lit(fallback)
    binned = F.least(F.floor(c / F.lit(width)), F.lit(n_bins - 1)).cast("int")
    return F.when(c.isNull(), fallback.cast("int")).otherwise(binned)


def cap_values(c: str | Column, at: float, replacement: float) -> Column:
    """Values at or above ``at`` become ``replacement``; null stays null."""
    c = col_(c)
    return F.when(c >= F.lit(at), F.lit(replacement)).otherwise(c)


def ceil_category(c: str | Column, step: float, cap: int) -> Column:
    """``min(ceil(x / step), cap)``; null and NaN also become ``cap``."""
    c = col_(c)
    return F.when(c.isNull() | F.isnan(c), F.lit(cap)).otherwise(F.least(F.ceil(c / F.lit(step)), F.lit(cap))).cast("int")


def assign_bin(c: str | Column, edges: Column | Sequence[float], max_edges: int | None = None) -> Column:
    """Number of edges at or below the value (right bisection); null stays null.

    With ``max_edges`` the edge array is read by position instead of through a
    higher-order function, which lets ``edges`` be a scalar subquery.
    """
    c = col_(c)
    if not isinstance(edges, Column):
        edges = F.array(*[F.lit(float(e)) for e in edges])
    if max_edges is None:
        return F.when(c.isNotNull(), F.size(F.filter(edges, lambda e: e <= c)))
    count = F.lit(0)
    for i in range(max_edges):
        count = count + F.coalesce((F.get(edges, i) <= c).cast("int"), F.lit(0))
    return F.when(c.isNotNull(), count)


def normal_density(c: str | Column, mu: Column | float, sigma: Column | float) -> Column:
    """Gaussian density N(mu, sigma) at the value."""
    c = col_(c)
    mu = mu if isinstance(mu, Column) else F.lit(mu)
    sigma = sigma if isinstance(sigma, Column) else F.lit(sigma)
    z = (c - mu) / sigma
    return F.exp(-(z * z) / 2) / (sigma * F.lit(math.sqrt(2 * math.pi)))
