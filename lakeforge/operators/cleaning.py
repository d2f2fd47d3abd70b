"""DataFrame -> DataFrame cleaning operators of the silver layer.

All of them are narrow (row-local) transformations: no shuffle, no UDF. Columns
are resolved against ``df.schema`` while the plan is built, so absent columns are
skipped the same way for every input file.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge import presets
from lakeforge.functions import columns as C


def _types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def drop_columns(df: DataFrame, cols: Iterable[str] = presets.DROPPED_COLUMNS) -> DataFrame:
    """Remove the listed columns, matching names exactly; absent names are ignored.

    Spark's own ``drop`` resolves names case-insensitively by default, so names
    are filtered against ``df.columns`` first and the rest is a projection.
    """
    gone = set(cols)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in gone])


def select_existing(df: DataFrame, cols: Sequence[str]) -> DataFrame | None:
    """Keep the listed columns that exist, in list order; None if none exists."""
    present = set(df.columns)
    keep = [c for c in cols if c in present]
    if not keep:
        return None
    return df.select(*[F.col(f"`{c}`") for c in keep])


def decode_codebook(df: DataFrame, codebook: Mapping[str, Mapping[object, str]] = presets.CODEBOOK,
                    default: str = presets.DEFAULT_LABEL) -> DataFrame:
    """Replace the codes of every codebook column present with their labels."""
    types = _types(df)
    exprs = {c: C.decode(F.col(f"`{c}`"), m, default, types[c]) for c, m in codebook.items() if c in types}
    return df.withColumns(exprs) if exprs else df


def add_income(df: DataFrame, band_col: str = presets.INCOME_BAND_COLUMN,
               values: Mapping[str, int] = presets.INCOME_BY_BAND,
               out: str = presets.INCOME_COLUMN) -> DataFrame:
    """Add the representative income of each band letter; unknown or null -> null."""
    if band_col not in df.columns:
        return df
    return df.withColumn(out, C.lookup(F.col(f"`{band_col}`"), values).cast("bigint"))


def add_membership_flags(df: DataFrame, cols: Sequence[str] = presets.SCORED_ASSETS,
                         members: Sequence[str] = presets.OWNED_ANSWERS,
                         suffix: str = presets.FLAG_SUFFIX) -> DataFrame:
    """Add ``<col><suffix>`` = 1 when the answer is one of ``members``, else 0."""
    present = [c for c in cols if c in df.columns]
    if not present:
        return df
    return df.withColumns({c + suffix: C.membership_flag(F.col(f"`{c}`"), members) for c in present})


def add_composite_index(df: DataFrame, assets: Sequence[str] = presets.SCORED_ASSETS,
                        income_col: str = presets.INCOME_COLUMN,
                        out: str = presets.INDEX_COLUMN,
                        suffix: str = presets.FLAG_SUFFIX) -> DataFrame:
    """Economic-capital index = owned scored assets + income / 1000, as double.

    Null income gives a null index; an absent income column counts as 0. The
    index is not computed when the first asset's flag is absent, and any other
    missing flag is an error naming the missing columns.
    """
    flags = [a + suffix for a in assets]
    if flags[0] not in df.columns:
        return df
    missing = [f for f in flags if f not in df.columns]
    if missing:
        raise KeyError(f"economic-capital index needs flag columns {missing}")
    owned = C.row_sum([F.col(f) for f in flags]).cast("double")
    income = (F.col(income_col).cast("double") / F.lit(1000.0)) if income_col in df.columns else F.lit(0.0)
    return df.withColumn(out, owned + income)


def economic_capital(df: DataFrame) -> DataFrame:
    """Income value, asset flags and the index, in that order, on raw answers."""
    return add_composite_index(add_membership_flags(add_income(df)))


def split_place_code(df: DataFrame, col: str = presets.PLACE_CODE_COLUMN,
                     width: int = presets.PLACE_CODE_WIDTH,
                     state_col: str = presets.STATE_PART_COLUMN) -> DataFrame:
    """Zero-pad the place code to ``width``; characters 1-2 become the state part
    and characters 3-6 replace the code (character 7 is discarded)."""
    types = _types(df)
    if col not in types:
        return df
    padded = C.zero_pad(F.col(f"`{col}`"), width, types[col])
    return df.withColumns({
        col: F.substring(padded, 3, 4),
        state_col: F.substring(padded, 1, 2),
    }).select(*[F.col(f"`{c}`") for c in df.columns], F.col(state_col))


def clip_scores(df: DataFrame, prefix: str = presets.SCORE_PREFIX,
                lo: float = presets.SCORE_RANGE[0], hi: float = presets.SCORE_RANGE[1]) -> DataFrame:
    """Coerce every ``prefix*`` column to double and clamp it to [lo, hi].

    Unparseable text and NaN become null; values are clamped, never removed.
    Idempotent.
    """
    types = _types(df)
    exprs = {c: C.clip(C.coerce_numeric(F.col(f"`{c}`"), t), lo, hi)
             for c, t in types.items() if c.startswith(prefix)}
    return df.withColumns(exprs) if exprs else df


def nullify_sentinels(df: DataFrame, values: Sequence[str] = presets.SENTINELS) -> DataFrame:
    """In every text column, a cell exactly equal to a sentinel becomes null."""
    exprs = {f.name: F.when(~F.col(f"`{f.name}`").isin(list(values)), F.col(f"`{f.name}`"))
             for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(exprs) if exprs else df


def silver_transform(df: DataFrame, order: str = "intended",
                     drop: Sequence[str] = presets.DROPPED_COLUMNS,
                     codebook: Mapping[str, Mapping[object, str]] = presets.CODEBOOK,
                     assets: Sequence[str] = presets.SCORED_ASSETS) -> DataFrame:
    """The silver cleaning chain, one narrow projection end to end.

    ``order="intended"`` looks income up on the raw band letters before decoding,
    so the economic-capital index is populated. ``order="reference"`` keeps the
    historical step order (decode, split, clip, nullify, then income and index),
    in which income is looked up on labels and comes out null.
    """
    if order not in ("intended", "reference"):
        raise ValueError("order must be 'intended' or 'reference'")
    out = drop_columns(df, drop)
    if order == "intended":
        out = add_income(out)
    out = decode_codebook(out, codebook)
    out = split_place_code(out)
    out = clip_scores(out)
    out = nullify_sentinels(out)
    if order == "reference":
        out = add_income(out)
    out = add_membership_flags(out, assets)
    out = add_composite_index(out, assets) if assets else out
    # Derived columns go last, in a fixed order, after the input columns.
    derived = [presets.STATE_PART_COLUMN, presets.INCOME_COLUMN] + \
        [a + presets.FLAG_SUFFIX for a in assets] + [presets.INDEX_COLUMN]
    base = [c for c in out.columns if c not in derived]
    return out.select(*[F.col(f"`{c}`") for c in base + [d for d in derived if d in out.columns]])


def column_group(df: DataFrame, group: str, groups: Mapping[str, Sequence[str]] = presets.COLUMN_GROUPS) -> DataFrame | None:
    """Project a cleaned table onto one named column group."""
    return select_existing(df, groups[group])
