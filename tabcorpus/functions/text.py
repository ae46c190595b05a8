"""String expressions: Unicode trimming, name normalization, slugs and numeric text.

Every helper returns a Spark ``Column`` so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's ``str.strip`` sees it: Unicode White_Space plus the
# ASCII information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"

# A number as text: optional sign, digits with an optional point (or a point
# and digits), optional exponent.  Words such as nan, inf, '1,5' or '?' fail.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# 32 lower-case hexadecimal digits, the canonical form of generated ids.
HEX32_PATTERN = r"^[0-9a-f]{32}\z"


def ustrip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col,
                            rf"(?U)^{_WS}+|{_WS}+\z", "")


def is_blank(col: Column | str) -> Column:
    """True when the text is null or only white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.length(ustrip(c)) == 0)


def normalized_name(col: Column | str) -> Column:
    """Collapse white-space runs to one space, trim and lower-case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(ustrip(F.regexp_replace(c, rf"(?U){_WS}+", " ")))


def slug(col: Column | str) -> Column:
    """Runs of non-alphanumeric ASCII become '_', '_' trimmed, lower-cased;
    'dataset' when nothing is left."""
    c = F.col(col) if isinstance(col, str) else col
    s = F.lower(F.regexp_replace(F.regexp_replace(c, r"[^A-Za-z0-9]+", "_"), r"^_+|_+\z", ""))
    return F.when(c.isNull() | (s == ""), F.lit("dataset")).otherwise(s)


def is_number_text(col: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number."""
    c = F.col(col) if isinstance(col, str) else col
    return ustrip(c).rlike(NUMBER_PATTERN)


def parse_number(col: Column | str) -> Column:
    """The trimmed text as a double when it is a plain number, else null."""
    c = F.col(col) if isinstance(col, str) else col
    t = ustrip(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_hex32(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(HEX32_PATTERN), F.lit(False))


def last_segment(col: Column | str) -> Column:
    """Last '/'-separated segment of a path, ignoring trailing slashes."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, r"([^/]*)/*\z", 1)


def shard_number(relpath: Column | str) -> Column:
    """The digits after 'shard_' when the last segment is 'shard_' plus digits
    only, else -1."""
    seg = last_segment(relpath)
    return F.when(seg.rlike(r"^shard_[0-9]+\z"),
                  F.regexp_extract(seg, r"^shard_([0-9]+)", 1).try_cast("bigint")) \
            .otherwise(F.lit(-1).cast("bigint"))
