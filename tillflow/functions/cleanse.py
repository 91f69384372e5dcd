"""Cleansing and type conversion as whole-table column transforms.

Each function maps a DataFrame to a DataFrame with built-in expressions only;
none collects rows.  ``narrow_integral_floats`` needs one aggregate pass to
decide column types, and computes it for all candidate columns at once.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts that stand for a missing value.
NULL_TOKENS = ("None", "nan", "NaT", "")
EPOCH = "1970-01-01 00:00:00"


def _string_cols(df: DataFrame, cols: list[str] | None = None) -> list[str]:
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return [c for c in names if cols is None or c in cols]


def _replace_cols(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def normalize_nulls(df: DataFrame, cols: list[str] | None = None, tokens=NULL_TOKENS) -> DataFrame:
    """Placeholder texts (exact, case-sensitive) and NaN numbers become NULL."""
    exprs = {}
    for f in df.schema.fields:
        if cols is not None and f.name not in cols:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            exprs[f.name] = F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs[f.name] = F.when(F.isnan(c), F.lit(None).cast(f.dataType)).otherwise(c)
    return _replace_cols(df, exprs)


def fill_defaults(df: DataFrame, defaults: dict[str, object], tokens=("", "nan")) -> DataFrame:
    """A listed column takes its default where NULL or (for text) one of ``tokens``; one default per column."""
    exprs = {}
    for f in df.schema.fields:
        if f.name not in defaults:
            continue
        c, d = F.col(f.name), F.lit(defaults[f.name]).cast(f.dataType)
        missing = c.isNull()
        if isinstance(f.dataType, T.StringType):
            missing = missing | c.isin(*tokens)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        exprs[f.name] = F.when(missing, d).otherwise(c)
    return _replace_cols(df, exprs)


def clean_by_regex(df: DataFrame, pattern: str = r"[\r\n\t]+", cols: list[str] | None = None,
                   replacement: str = " ") -> DataFrame:
    """Replace every match of ``pattern`` in text columns by ``replacement``."""
    return _replace_cols(df, {c: F.regexp_replace(F.col(c), pattern, replacement)
                              for c in _string_cols(df, cols)})


def strip_control_chars(df: DataFrame, cols: list[str] | None = None, nul: str = " ",
                        remove_cr: bool = True) -> DataFrame:
    """NUL becomes ``nul`` (a space, or '' to remove it); carriage returns are removed."""
    exprs = {}
    for c in _string_cols(df, cols):
        e = F.regexp_replace(F.col(c), "\u0000", nul)
        if remove_cr:
            e = F.regexp_replace(e, "\r", "")
        exprs[c] = e
    return _replace_cols(df, exprs)


def remove_nul(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Remove NUL characters from text columns, changing nothing else."""
    return strip_control_chars(df, cols, nul="", remove_cr=False)


def narrow_integral_floats(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Float columns with a NULL and no fractional value become nullable bigint.

    One aggregate pass evaluates the rule for every candidate column.
    """
    cands = [f.name for f in df.schema.fields
             if isinstance(f.dataType, (T.DoubleType, T.FloatType)) and (cols is None or f.name in cols)]
    if not cands:
        return df
    aggs = []
    for c in cands:
        v = F.col(c)
        aggs.append((F.count_if(v.isNull() | F.isnan(v)) > 0).alias(f"{c}__nulls"))
        aggs.append(F.coalesce(F.bool_and(F.when(v.isNotNull() & ~F.isnan(v), v == F.floor(v))),
                               F.lit(True)).alias(f"{c}__whole"))
    stats = df.agg(*aggs).first()
    narrow = [c for c in cands if stats[f"{c}__nulls"] and stats[f"{c}__whole"]]
    return _replace_cols(df, {c: F.when(~F.isnan(F.col(c)), F.col(c)).cast("long") for c in narrow})


_CAST_NAMES = {"bigint": "bigint", "int": "int", "integer": "int", "smallint": "smallint",
               "tinyint": "smallint", "bool": "boolean", "boolean": "boolean"}


def cast_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Cast by a type map.

    Integer casts accept whole decimal values and text such as ``'3.0'`` (read
    through a decimal); a fraction or an out-of-range value fails the job.
    Boolean casts use numeric truth: non-zero is true, NULL stays NULL.
    ``tinyint`` is stored in 16 bits like ``smallint``.
    """
    exprs = {}
    types = {f.name: f.dataType for f in df.schema.fields}
    for name, target in mapping.items():
        kind = _CAST_NAMES.get(target.lower(), target.lower())
        c = F.col(name)
        if kind == "boolean":
            if isinstance(types[name], T.BooleanType):
                exprs[name] = c
            else:
                exprs[name] = c.cast("decimal(38,10)") != 0
        elif kind in ("bigint", "int", "smallint"):
            exact = c.cast("decimal(38,10)")
            check = F.when(exact != F.floor(exact),
                           F.raise_error(F.concat(F.lit(f"{name}: fraction in integer cast: "), exact.cast("string"))))
            exprs[name] = F.coalesce(check.cast(kind), exact.cast(kind))
        else:
            exprs[name] = c.cast(kind)
    return _replace_cols(df, exprs)


def null_epoch_timestamps(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Date and time values at or before the epoch become NULL (text columns are left alone)."""
    exprs = {}
    for f in df.schema.fields:
        if cols is not None and f.name not in cols:
            continue
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType, T.DateType)):
            epoch = F.lit(EPOCH).cast(f.dataType)
            exprs[f.name] = F.when(F.col(f.name) > epoch, F.col(f.name))
    return _replace_cols(df, exprs)


def array_to_string(df: DataFrame, cols: list[str], sep: str = ", ") -> DataFrame:
    """Join list elements with ``sep``; NULL elements are skipped, a NULL list stays NULL."""
    return _replace_cols(df, {c: F.array_join(F.col(c).cast("array<string>"), sep) for c in cols})


def nested_to_json(df: DataFrame, cols: list[str] | None = None, suffix: str = "") -> DataFrame:
    """Render array, struct and map columns as lossless JSON text (nested NULLs written as null)."""
    nested = [f.name for f in df.schema.fields
              if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)) and (cols is None or f.name in cols)]
    opts = {"ignoreNullFields": "false"}
    exprs = {c: F.to_json(F.col(c), opts) for c in nested}
    if not suffix:
        return _replace_cols(df, exprs)
    return df.select(*[exprs[c].alias(c + suffix) if c in exprs else F.col(c) for c in df.columns])


def convert_for_export(df: DataFrame, schema_types: dict[str, str] | None = None, for_parquet: bool = False) -> DataFrame:
    """Convert values for text exports.

    Decimals become doubles; times and dates become ``yyyy-MM-dd HH:mm:ss``
    text (a date declared ``DATE`` stays ``yyyy-MM-dd``); binary becomes
    base64 text without line breaks, or an integer when declared ``INTEGER``.
    With ``for_parquet`` times keep their type.
    """
    declared = {k: v.upper() for k, v in (schema_types or {}).items()}
    exprs = {}
    for f in df.schema.fields:
        c, t = F.col(f.name), f.dataType
        if isinstance(t, T.DecimalType):
            exprs[f.name] = c.cast("double")
        elif isinstance(t, (T.TimestampType, T.TimestampNTZType)) and not for_parquet:
            exprs[f.name] = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif isinstance(t, T.DateType) and not for_parquet:
            fmt = "yyyy-MM-dd" if declared.get(f.name) == "DATE" else "yyyy-MM-dd 00:00:00"
            exprs[f.name] = F.date_format(c, fmt)
        elif isinstance(t, T.DayTimeIntervalType):
            exprs[f.name] = c.cast("string")
        elif isinstance(t, T.BinaryType):
            if declared.get(f.name) == "INTEGER":
                exprs[f.name] = F.conv(F.hex(c), 16, 10).cast("decimal(38,0)")
            else:
                exprs[f.name] = F.regexp_replace(F.base64(c), "[\r\n]", "")
    return _replace_cols(df, exprs)


def render_schema_json(schema: T.StructType) -> str:
    """Export schema as JSON text: name, type and mode per column (times always nullable)."""
    kinds = {T.LongType: "INTEGER", T.IntegerType: "INTEGER", T.ShortType: "INTEGER", T.ByteType: "INTEGER",
             T.DoubleType: "FLOAT", T.FloatType: "FLOAT", T.DecimalType: "FLOAT", T.BooleanType: "BOOLEAN",
             T.TimestampType: "TIMESTAMP", T.TimestampNTZType: "DATETIME", T.DateType: "DATE",
             T.BinaryType: "BYTES"}
    out = []
    for f in schema.fields:
        kind = next((v for k, v in kinds.items() if isinstance(f.dataType, k)), "STRING")
        timeish = kind in ("TIMESTAMP", "DATETIME", "DATE")
        out.append({"name": f.name, "type": kind, "mode": "NULLABLE" if f.nullable or timeish else "REQUIRED"})
    return json.dumps(out)
