"""Typed reads from open JSON held as Spark ``VariantType``.

JSON records in a catalog are open: keys may be absent, explicitly null, or of
the wrong type.  These helpers read a path and accept the value only when its
JSON type is the expected one, so the string "true" is not a boolean and 24.0
is not an integer.  All of them run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .text import is_blank


def parse(text: Column) -> Column:
    """Strict JSON to variant; null for invalid text (NaN, Infinity, truncation
    or anything after the value).

    Of a repeated key the last value counts.  Spark refuses such objects unless the
    session allows them, so this allows them in the active session.

    The parser stops at the end of the first value.  Text that holds exactly one value
    is also valid as the only element of an array and as the only member of an object;
    no trailing text is valid in both places.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    alone = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull())
    return F.when(alone, F.try_parse_json(text))


def node(v: Column, path: str) -> Column:
    """The variant at ``path`` ('$.a.b'); SQL NULL when absent."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column, path: str = "$") -> Column:
    """JSON type name at ``path``: OBJECT..., ARRAY..., STRING, BIGINT, DECIMAL...,
    DOUBLE, BOOLEAN, VOID (explicit null); SQL NULL when absent."""
    return F.schema_of_variant(node(v, path) if path != "$" else v)


def present(v: Column, path: str) -> Column:
    """True when the key exists, even with a null value."""
    return node(v, path).isNotNull()


def is_object(v: Column, path: str = "$") -> Column:
    return F.coalesce(kind(v, path).startswith("OBJECT<"), F.lit(False))


def is_null_or_absent(v: Column, path: str) -> Column:
    k = kind(v, path)
    return k.isNull() | (k == "VOID")


def get_int(v: Column, path: str) -> Column:
    """A JSON integer as bigint; null for anything else (strings, booleans,
    decimals such as 24.0, explicit null, absent)."""
    return F.when(kind(v, path) == "BIGINT", F.try_variant_get(v, path, "bigint"))


def get_number(v: Column, path: str) -> Column:
    """A JSON number (integer or not) as double; null otherwise."""
    k = kind(v, path)
    isnum = (k == "BIGINT") | (k == "DOUBLE") | (k == "FLOAT") | k.startswith("DECIMAL")
    return F.when(isnum, F.try_variant_get(v, path, "double"))


def get_str(v: Column, path: str) -> Column:
    """A JSON string; null for any other type."""
    return F.when(kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def get_nonblank_str(v: Column, path: str) -> Column:
    s = get_str(v, path)
    return F.when(~is_blank(s), s)


def get_bool(v: Column, path: str) -> Column:
    """A JSON boolean; null for the text 'true' or any other type."""
    return F.when(kind(v, path) == "BOOLEAN", F.try_variant_get(v, path, "boolean"))


def keys(text: Column, path: str = "$") -> Column:
    """Sorted key names of the object at ``path`` of JSON text; null if not an object."""
    sub = text if path == "$" else F.get_json_object(text, path)
    return F.array_sort(F.json_object_keys(sub))


def fields(text: str) -> Column:
    """The fields of a JSON object as a map from name to variant."""
    return F.try_variant_get(parse(F.col(text)), "$", "map<string,variant>")


def by_value(text: str) -> Column:
    """Compact JSON as its tokens, with every number written one way: 1, 1.0 and 1e0 are equal.

    Whole numbers of up to 18 digits keep all of them; others count as doubles.
    """
    tokens = F.regexp_extract_all(text, F.lit(r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][-+.0-9eE]*+|[^-"0-9]++'), F.lit(0))
    number = lambda t: t.cast("double")
    whole = lambda t: (number(t) == F.floor(number(t))) & (F.abs(number(t)) < 1e18)
    return F.transform(tokens, lambda t: (
        F.when(~t.rlike("^-?[0-9]") | t.rlike("^-?[0-9]{1,18}$"), t)
        .when(whole(t), number(t).cast("bigint").cast("string"))
        .otherwise(number(t).cast("string"))))
