"""Hash expressions: MD5 buckets, location digests and draw orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_mod(key: Column, modulus: int) -> Column:
    """The 128-bit MD5 of ``key`` read as an unsigned integer, modulo ``modulus``.

    The hex digest is cut into four 32-bit chunks a, b, c, d so that the value is
    a*2^96 + b*2^64 + c*2^32 + d.  Each power of two is reduced modulo
    ``modulus`` in Python, so the sum stays far below the 64-bit limit.
    """
    if modulus <= 0 or modulus > 1_000_000:
        raise ValueError("modulus must lie in 1..1000000")
    h = F.md5(key)
    chunks = [F.conv(F.substring(h, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]
    weights = [pow(2, 96, modulus), pow(2, 64, modulus), pow(2, 32, modulus), 1]
    total = None
    for w, c in zip(weights, chunks):
        term = (c % modulus) * F.lit(w)
        total = term if total is None else total + term
    return (total % modulus).cast("int")


def split_of_bucket(bucket: Column, buckets: int, train_ratio: float, val_ratio: float) -> Column:
    """'train', 'val' or 'test' from a bucket, comparing in double precision."""
    p = bucket.cast("double") / F.lit(float(buckets))
    return (F.when(p < F.lit(float(train_ratio)), "train")
             .when(p < F.lit(float(train_ratio) + float(val_ratio)), "val")
             .otherwise("test"))


def draw_key(stage: str, seed: int, group: Column, member: Column) -> Column:
    """Hex MD5 of 'stage:seed:group:member', the seeded draw order of a row."""
    return F.md5(F.concat_ws(":", F.lit(stage), F.lit(str(seed)), group.cast("string"),
                             member.cast("string")))
