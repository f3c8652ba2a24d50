"""Column expressions shared by the jobs.

Everything here builds a Catalyst expression, so it runs inside whole-stage code generation on
the executors; nothing calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional surrounding spaces, optional sign, ASCII digits, optional fraction.
DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
# A whole-line integer: optional sign and ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A numeric character reference, decimal or hexadecimal.
ENTITY_PATTERN = "&(#[0-9]+|#[xX][0-9a-fA-F]+|lt|gt|quot|apos|amp);"

# Whitespace characters, spelled out so every engine agrees: ASCII tab to carriage return, the
# four information separators, space, next line, no-break space and the Unicode space separators.
WHITESPACE_CLASS = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: str | Column, sep: str) -> Column:
    """Split at each separator after dropping trailing empty fields.

    An empty text (or one made only of separators) yields an empty array.
    """
    c = _col(c)
    trimmed = F.regexp_replace(c, f"(?:{sep})+\\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, sep, -1))


def split_all(c: str | Column, sep: str) -> Column:
    """Split at each separator, keeping every field including trailing empty ones."""
    return F.split(_col(c), sep, -1)


def is_decimal(c: str | Column) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN)


def to_double(c: str | Column) -> Column:
    """Cast a checked decimal text (see :func:`is_decimal`) to double.

    ``try_cast`` keeps this safe when the optimizer evaluates it before the validity check.
    """
    return F.trim(_col(c)).try_cast("double")


def all_decimal(arr: str | Column) -> Column:
    """True when every element of a string array is a decimal number."""
    return F.forall(_col(arr), lambda x: x.rlike(DECIMAL_PATTERN))


def int32_or_null(c: str | Column) -> Column:
    """The 32-bit integer a text spells exactly (sign and ASCII digits only), else null."""
    c = _col(c)
    as_long = F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))
    return F.when(as_long.between(INT32_MIN, INT32_MAX), as_long.cast("int"))


def unit_fraction(seed: int | str, key: str | Column) -> Column:
    """A number in [0, 1) from the first eight hex digits of md5('<seed>:<key>').

    The value depends only on the seed and the key, so splits and samples built on it do not
    change with partitioning or with the other rows.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(16**8)


def decode_entities(c: str | Column) -> Column:
    """Decode &lt; &gt; &quot; &apos; &amp; and numeric references in one pass.

    Decoded text is not decoded again, so ``&#38;lt;`` gives ``&lt;``. References to numbers that
    are no characters stay as they are.
    """
    c = _col(c)
    pieces = F.split(c, ENTITY_PATTERN, -1)
    names = F.regexp_extract_all(c, F.lit(ENTITY_PATTERN), 1)

    def to_char(name: Column) -> Column:
        digits = F.regexp_extract(name, "^#[xX]?0*([0-9a-fA-F]*)$", 1)
        number = F.when(F.length(digits) > 7, F.lit(None)).when(
            F.lower(F.substring(name, 2, 1)) == "x", F.conv(digits, 16, 10)).otherwise(digits).try_cast("bigint")
        known = number.between(0, 0xD7FF) | number.between(0xE000, 0x10FFFF)
        char = F.decode(F.unhex(F.lpad(F.hex(F.when(known, number)), 8, "0")), "UTF-32")
        for entity, text in (("lt", "<"), ("gt", ">"), ("quot", '"'), ("apos", "'"), ("amp", "&")):
            char = F.when(name == entity, text).otherwise(char)
        return F.coalesce(char, F.concat(F.lit("&"), name, F.lit(";")))

    chars = F.concat(F.transform(names, to_char), F.array(F.lit("")))
    return F.array_join(F.zip_with(pieces, chars, lambda p, ch: F.concat(p, ch)), "")


def collapse_whitespace(c: str | Column) -> Column:
    """Every run of whitespace (see ``WHITESPACE_CLASS``) becomes one space; nothing is trimmed."""
    return F.regexp_replace(_col(c), WHITESPACE_CLASS + "+", " ")


def sum_array(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def l2_norm(arr: str | Column) -> Column:
    return F.sqrt(sum_array(F.transform(_col(arr), lambda x: x * x)))


def l2_normalize(arr: str | Column) -> Column:
    """Scale a vector to unit Euclidean length; a zero vector stays zero."""
    arr = _col(arr)
    norm = l2_norm(arr)
    return F.when(norm == 0, arr).otherwise(F.transform(arr, lambda x: x / norm))


def euclidean_distance(a: str | Column, b: str | Column) -> Column:
    return F.sqrt(sum_array(F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))))


def dot(a: str | Column, b: str | Column) -> Column:
    return sum_array(F.zip_with(_col(a), _col(b), lambda x, y: x * y))


def double_array_literal(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")


def nearest_center(features: str | Column, centers: Sequence[Sequence[float]]) -> Column:
    """Struct(cluster, distance): the nearest of the given centres, ties to the lowest number."""
    centers_col = F.array(*[double_array_literal(c) for c in centers])
    dists = F.transform(centers_col, lambda c: euclidean_distance(features, c))
    best = F.array_min(dists)
    return F.struct((F.array_position(dists, best) - 1).cast("int").alias("cluster"), best.alias("distance"))


def parse_numbers(c: str | Column, type_: str = "double", strict: bool = False) -> Column:
    """Convert text to ``type_``: malformed values become null, or fail the job when ``strict``."""
    c = _col(c)
    return F.trim(c).cast(type_) if strict else F.trim(c).try_cast(type_)
