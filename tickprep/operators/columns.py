"""Column selection, default roles and small projections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType


def is_numeric_type(dtype) -> bool:
    """Integer, floating and decimal types; booleans are not numeric here."""
    return isinstance(dtype, NumericType) and not isinstance(dtype, BooleanType)


def resolve_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """The named columns, checked to exist and be numeric, or every numeric column.

    ``None`` means all numeric columns; an empty list selects nothing.
    Unknown names raise ``KeyError`` and non-numeric ones ``TypeError``.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    if columns is None:
        return [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]
    out = list(columns)
    missing = [c for c in out if c not in types]
    if missing:
        raise KeyError(f"unknown columns: {missing}")
    wrong = [c for c in out if not is_numeric_type(types[c])]
    if wrong:
        raise TypeError(f"columns are not numeric: {wrong}")
    return out


def column_roles(df: DataFrame) -> list[tuple[str, int, bool, str]]:
    """(name, position, numeric, role) per column, from the schema alone.

    The target is the column named ``y`` if there is one, else the first
    numeric column; the response is the first column that is not the
    target, not named ``date`` and not starting with ``outlier_``.
    """
    fields = df.schema.fields
    numeric = [is_numeric_type(f.dataType) for f in fields]
    names = [f.name for f in fields]
    if "y" in names:
        target = "y"
    else:
        target = next((n for n, isnum in zip(names, numeric) if isnum), None)
    response = next(
        (n for n in names if n != target and n != "date" and not n.startswith("outlier_")), None
    )
    out = []
    for i, (n, isnum) in enumerate(zip(names, numeric)):
        role = "target" if n == target else "response" if n == response else "other"
        out.append((n, i, isnum, role))
    return out


def conform_columns(
    df: DataFrame, mapping: Mapping[str, str] | None = None, keep: Sequence[str] | None = None, lowercase: bool = False
) -> DataFrame:
    """Rename by ``mapping`` (or to lower case), then keep an ordered column list.

    A kept column that does not exist raises ``KeyError``.
    """
    out = df
    if mapping:
        out = out.withColumnsRenamed(dict(mapping))
    if lowercase:
        out = out.toDF(*[c.lower() for c in out.columns])
    if keep is not None:
        absent = [c for c in keep if c not in out.columns]
        if absent:
            raise KeyError(f"missing columns: {absent}")
        out = out.select(*[F.col(f"`{c}`") for c in keep])
    return out


def filter_by_flag(df: DataFrame, flag: str, keep_flagged: bool, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the flagged rows, or remove them, then project."""
    cond = F.coalesce(F.col(flag), F.lit(False))
    out = df.where(cond if keep_flagged else ~cond)
    return out.select(*columns) if columns is not None else out


def conditional_shift(df: DataFrame, column: str, condition: Column, delta: float) -> DataFrame:
    """Add ``delta`` to ``column`` on rows that meet ``condition``; other rows are unchanged."""
    c = F.col(column)
    return df.withColumn(column, F.when(condition, c + F.lit(float(delta))).otherwise(c))


def stack_labeled(frames: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Stack like-shaped results under a label column (long form)."""
    out = None
    for label, frame in frames.items():
        part = frame.select(F.lit(label).alias(label_col), *frame.columns)
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("nothing to stack")
    return out
