"""Column helpers shared by every operator: quoting, type families, missing values.

Header names may hold dots, spaces or backticks, so columns are always addressed
through :func:`qcol`, never by parsing a name. Type families group Spark types the
way the profiling and role rules need them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER = "integer"
FLOATING = "floating"
DECIMAL = "decimal"
BOOLEAN = "boolean"
STRING = "string"
DATETIME = "datetime"
NESTED = "nested"
OTHER = "other"

NUMERIC_FAMILIES = (INTEGER, FLOATING, DECIMAL)


def qcol(name: str) -> Column:
    """A column reference that takes ``name`` literally (dots, spaces, backticks)."""
    return F.col("`" + name.replace("`", "``") + "`")


def family_of(data_type: T.DataType) -> str:
    """The type family of a Spark type."""
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return INTEGER
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return FLOATING
    if isinstance(data_type, T.DecimalType):
        return DECIMAL
    if isinstance(data_type, T.BooleanType):
        return BOOLEAN
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        return STRING
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return DATETIME
    if isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        return NESTED
    return OTHER


@dataclass(frozen=True)
class ColumnInfo:
    """Name, 0-based position, Spark type string and family of one column."""

    position: int
    name: str
    spark_type: str
    family: str
    data_type: T.DataType

    @property
    def is_numeric(self) -> bool:
        return self.family in NUMERIC_FAMILIES


def columns_of(df: DataFrame, names: list[str] | None = None) -> list[ColumnInfo]:
    """Column infos of ``df`` (all columns, or ``names`` in the order given)."""
    fields = df.schema.fields
    if names is None:
        chosen = list(enumerate(fields))
    else:
        index = {f.name: i for i, f in enumerate(fields)}
        missing = [n for n in names if n not in index]
        if missing:
            raise ValueError(f"columns not in the table: {missing}")
        chosen = [(index[n], fields[index[n]]) for n in names]
    return [ColumnInfo(i, f.name, f.dataType.simpleString(), family_of(f.dataType), f.dataType) for i, f in chosen]


def is_missing(info: ColumnInfo) -> Column:
    """True where the column holds no present value (NULL, or NaN in a floating column)."""
    c = qcol(info.name)
    if info.family == FLOATING:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def flt_max() -> float:
    """The largest finite single-precision value."""
    return 3.4028234663852886e38


def sql_ident(name: str) -> str:
    """``name`` as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


_SQL_ESCAPES = {"\\": "\\\\", "'": "\\'", "\n": "\\n", "\r": "\\r", "\t": "\\t", "\0": "\\0"}


def sql_string(value: str) -> str:
    """``value`` as a Spark SQL string literal (quotes, backslashes and control characters escaped)."""
    out = []
    for ch in value:
        if ch in _SQL_ESCAPES:
            out.append(_SQL_ESCAPES[ch])
        elif ord(ch) < 32:
            out.append("\\u%04x" % ord(ch))
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"
