"""Path expressions: relative locators and their resolution, in the JVM."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Scheme and authority of a path on a named file system, such as ``s3a://bucket`` or ``file:``.
_SCHEME = r"^([A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?)"


def _system(path: Column) -> Column:
    return F.regexp_extract(path, _SCHEME, 1)


def _segments(path: Column) -> Column:
    return F.filter(F.split(F.regexp_replace(path, _SCHEME, ""), "/"), lambda s: (s != "") & (s != "."))


def normalize(path: Column) -> Column:
    """Absolute path with '.' and empty segments removed and '..' applied; a URI keeps its scheme and authority."""
    init = F.array().cast("array<string>")

    def step(stack, seg):
        return F.when(seg == "..", F.slice(stack, 1, F.greatest(F.size(stack) - 1, F.lit(0)))) \
                .otherwise(F.concat(stack, F.array(seg)))

    return F.concat(_system(path), F.lit("/"), F.array_join(F.aggregate(_segments(path), init, step), "/"))


def relative_to(path: Column, base: str) -> Column:
    """``path`` (absolute) relative to the folder ``base`` (absolute).

    A path on another file system than ``base`` has no relative form and stays as it is.
    """
    found = re.match(_SCHEME, base)
    system = found[1] if found else ""
    base_segs = [s for s in base[len(system):].split("/") if s and s != "."]
    segs = _segments(path)
    same = F.zip_with(segs, F.array(*[F.lit(s) for s in base_segs]) if base_segs
                      else F.array().cast("array<string>"),
                      lambda a, b: F.coalesce(a == b, F.lit(False)))
    first_diff = F.array_position(same, False)
    common = F.when(first_diff == 0, F.size(same)).otherwise(first_diff - 1)
    common = F.least(common, F.size(segs), F.lit(len(base_segs)))
    ups = F.lit(len(base_segs)) - common
    rest = F.array_join(F.slice(segs, common + 1, F.greatest(F.size(segs) - common, F.lit(0))), "/")
    return F.when(_system(path) == system, F.concat(F.repeat(F.lit("../"), ups), rest)).otherwise(path)


def resolve(base: str, rel: Column) -> Column:
    """Resolve a relative locator against the folder ``base``; a full path stands for itself."""
    full = (_system(rel) != "") | rel.startswith("/")
    return normalize(F.when(full, rel).otherwise(F.concat(F.lit(base.rstrip("/") + "/"), rel)))
