"""Typing of landing field text.

The landing feed can arrive either as CSV files or as a table of field texts
(one row per CSV line, every field a string).  Both are typed by these
expressions: a field that is not a literal of its type becomes NULL and the
line is kept.  They are plain Catalyst expressions, so typing
runs inside whole-stage code generation with no Python in the loop.

Rules, per target type:

* empty text is NULL for every type;
* integers: optional sign and ASCII digits, in range; padding or a decimal
  point gives NULL;
* decimals: grouping commas are dropped (``12,50`` is 1250.00), the value is
  rounded half away from zero to the scale and is NULL when it needs more
  precision than the type has; padding gives NULL;
* timestamps: ``yyyy-MM-dd HH:mm:ss``, a bare date (midnight), or ISO text with
  an offset (converted to the session zone); a time without a full date is NULL,
  as it would otherwise be read as today's;
* dates: ``yyyy-M-d``, with nothing after it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

# Plain signed integer literal.  ``\z`` is the very end: ``$`` would let a final line break pass.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Decimal literal as java.math.BigDecimal reads it, after commas are removed.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A full date, alone or followed by a time of day.
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:.*)?\z"


def present(text: Column) -> Column:
    """The text, or NULL when it is NULL or empty (an empty CSV field)."""
    return F.when(text != F.lit(""), text)


def parse_integral(text: Column, data_type: DataType) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    digits = F.replace(text, F.lit(","), F.lit(""))
    return F.when(digits.rlike(DECIMAL_TEXT), digits.try_cast(data_type))


def parse_field(text: Column, data_type: DataType) -> Column:
    """Type one landing field's text; untypable text gives NULL.

    Empty text is NULL for every type: text fields map it explicitly, the
    other types reject it through their literal check or cast.
    """
    if isinstance(data_type, StringType):
        return present(text)
    if isinstance(data_type, (IntegerType, LongType)):
        return parse_integral(text, data_type)
    if isinstance(data_type, DecimalType):
        return parse_decimal(text, data_type)
    if isinstance(data_type, (TimestampType, DateType)):
        literal = DATE_TEXT if isinstance(data_type, DateType) else TIMESTAMP_TEXT
        return F.when(text.rlike(literal), text.try_cast(data_type))
    raise TypeError(f"no landing typing rule for {data_type.simpleString()}")


def is_bad(text: Column, data_type: DataType) -> Column:
    """True when the text is present but types to NULL (text fields never fail)."""
    if isinstance(data_type, StringType):
        return F.lit(False)
    return present(text).isNotNull() & parse_field(text, data_type).isNull()
