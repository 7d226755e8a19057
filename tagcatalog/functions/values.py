"""Tag value expressions.

Every tag value is text. These helpers read numbers out of it, normalise it for comparison and
write numbers and times back as text, always with JVM-side built-ins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TEXT = r"^-?[0-9]+$"
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c) -> Column:
    """The comparison form of a tag value: lower-cased, trailing spaces removed. Accents kept."""
    return F.lower(F.rtrim(col(c)))


def as_int(c) -> Column:
    """The whole number written in a text value, or NULL when the text is not an integer."""
    c = col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def as_number(c) -> Column:
    """The number written in a text value, or NULL when the text is not a number."""
    c = col(c)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))


def nonempty(c) -> Column:
    """The value, or NULL when it is NULL or only spaces."""
    c = col(c)
    return F.when(F.trim(c) != "", c)


def as_text(c) -> Column:
    """A number, date or text as tag text; times as ``yyyy-MM-dd HH:mm:ss``."""
    return col(c).cast("string")


def time_text(c) -> Column:
    return F.date_format(col(c), TIME_FORMAT)


def ts_literal(text: str) -> Column:
    """A timestamp literal without time zone, matching how the extracts store times (UTC)."""
    return F.lit(text).cast("timestamp_ntz")


def json_record(text: Column, schema: T.DataType) -> Column:
    """The text parsed as a record (``value``, ``corrupt``): ``corrupt`` is NULL if all of it is one JSON document of this schema.

    ``from_json`` alone ignores what follows a document and wraps a lone object into an array; as a field of an object
    the text must fit exactly, or the whole record counts as corrupt.
    """
    whole = T.StructType([T.StructField("value", schema), T.StructField("corrupt", T.StringType())])
    return F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), whole, {"columnNameOfCorruptRecord": "corrupt"})


def strict_json(text: Column, schema: T.DataType) -> Column:
    """The parsed text, or NULL unless all of it is one JSON document of this schema."""
    record = json_record(text, schema)
    return F.when(record["corrupt"].isNull(), record["value"])
