"""Column -> Column building blocks.

Every function returns a native Spark expression, so chains of them stay inside
one whole-stage-codegen projection and Catalyst can prune and fold them.
Lookups are literal maps (folded to a single constant), never joins or UDFs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text accepted as a number: optional sign, then a decimal with an optional
# exponent, or an infinity. Anything else (decimal comma, 'NaN', hex, Java
# suffixes such as '1d') is rejected before casting.
NUMBER_PATTERN = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))$"
INTEGER_PATTERN = r"^[+-]?\d+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_numeric(c: Column | str, data_type: T.DataType | None = None) -> Column:
    """Parse a value into a double; unparseable text and NaN become null.

    Numeric inputs are cast; text is trimmed and accepted only if it matches
    NUMBER_PATTERN. Pass ``data_type`` (the column's type) to avoid a regex on
    columns that are already numeric.
    """
    c = _col(c)
    if isinstance(data_type, T.NumericType):
        d = c.cast("double")
    else:
        s = F.trim(c.cast("string"))
        d = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.when(~F.isnan(d), d)


def clip(c: Column | str, lo: float, hi: float) -> Column:
    """Clamp a double to [lo, hi]; null and NaN give null (never a bound)."""
    c = _col(c)
    return (
        F.when(c.isNull() | F.isnan(c), F.lit(None).cast("double"))
        .when(c < lo, F.lit(float(lo)))
        .when(c > hi, F.lit(float(hi)))
        .otherwise(c)
    )


def _is_numeric_codebook(mapping: Mapping[object, str]) -> bool:
    return all(isinstance(k, int) and not isinstance(k, bool) for k in mapping)


def lookup(c: Column | str, mapping: Mapping[object, object], data_type: T.DataType | None = None) -> Column:
    """Look a value up in a literal map; missing or null keys give null.

    Integer-keyed maps match by numeric value (1.0 and the text '1' both match
    key 1; 1.5 matches nothing). Text-keyed maps match the exact text.
    """
    c = _col(c)
    if _is_numeric_codebook(mapping):
        key = coerce_numeric(c, data_type)
        pairs = [x for k, v in mapping.items() for x in (F.lit(float(k)), F.lit(v))]
    else:
        key = c.cast("string")
        pairs = [x for k, v in mapping.items() for x in (F.lit(str(k)), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), key)


def decode(c: Column | str, mapping: Mapping[object, str], default: str,
           data_type: T.DataType | None = None) -> Column:
    """Replace a code with its label; null and unknown codes get ``default``."""
    return F.coalesce(lookup(c, mapping, data_type), F.lit(default))


def membership_flag(c: Column | str, members: Iterable[str]) -> Column:
    """1 when the value is exactly one of ``members``, else 0 (null gives 0)."""
    return F.when(_col(c).cast("string").isin(list(members)), F.lit(1).cast("bigint")).otherwise(
        F.lit(0).cast("bigint"))


def row_sum(cols: Iterable[Column | str]) -> Column:
    """Sum across columns of one row, a null term counting as 0."""
    terms = [F.coalesce(_col(c), F.lit(0)) for c in cols]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def integer_text(c: Column | str, data_type: T.DataType | None = None) -> Column:
    """Decimal text of an integer code; whole doubles print without '.0'."""
    c = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        whole = c.cast("double") == F.floor(c.cast("double"))
        return F.when(whole, c.cast("double").cast("long").cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def zero_pad(c: Column | str, width: int, data_type: T.DataType | None = None) -> Column:
    """Left-pad the decimal text with zeros to ``width``; never truncates.

    A leading '-' stays in front of the zeros (-12 -> '-000012').
    """
    s = integer_text(c, data_type)
    negative = s.startswith("-")
    padded_neg = F.concat(F.lit("-"), F.lpad(F.substring(s, 2, 1 << 30), width - 1, "0"))
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(F.length(s) >= width, s)
        .when(negative, padded_neg)
        .otherwise(F.lpad(s, width, "0"))
    )


def latin1_storable(c: Column | str) -> Column:
    """Replace each character Latin-1 cannot hold by '?', as a Latin-1 file would."""
    return F.regexp_replace(_col(c), r"[^\x{0}-\x{FF}]", "?")


def non_latin1_present(c: Column | str) -> Column:
    """True when the text holds a character outside Latin-1."""
    return _col(c).rlike(r"[^\x{0}-\x{FF}]")
