"""Typed columns of the stored purchase table and the constraints they enforce.

Raw purchase fields arrive as text.  The stored table types them:
``member_id int, date date, country string, gender string, ip_address
string, amount decimal(12,2), vip boolean, product_id int, card_type string,
serial string, zone string``.  Casting never raises: a value that does not
fit becomes NULL and the row gets a ``<column>:type`` violation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType, IntegerType, StringType

AMOUNT_TYPE = DecimalType(12, 2)

STORED_TYPES: dict[str, DataType] = {
    "member_id": IntegerType(),
    "date": DateType(),
    "country": StringType(),
    "gender": StringType(),
    "ip_address": StringType(),
    "amount": AMOUNT_TYPE,
    "vip": BooleanType(),
    "product_id": IntegerType(),
    "card_type": StringType(),
    "serial": StringType(),
    "zone": StringType(),
}
"""Stored type of each purchase field, in field order."""

# Longest text, in characters, each text column of the stored table accepts.
TEXT_LIMITS: dict[str, int] = {
    "country": 2,
    "gender": 6,
    "ip_address": 15,
    "card_type": 100,
    "serial": 12,
    "zone": 6,
}

# Columns that may be stored as NULL.
NULLABLE = frozenset({"date"})


def to_int(value: Column) -> Column:
    """Optional sign and ASCII digits within int range, else NULL (no trimming)."""
    return F.when(value.rlike(r"\A[+-]?[0-9]+\z"), value.try_cast(IntegerType()))


def to_strict_date(value: Column) -> Column:
    """Exactly ``yyyy-MM-dd`` naming a real calendar day, else NULL."""
    return F.when(value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(value, "yyyy-MM-dd"))


def to_amount(value: Column) -> Column:
    """Dollars: one optional leading ``$``, digits, optional ``.`` and one or two
    digits, within ``decimal(12,2)``, else NULL."""
    unsigned = F.regexp_replace(value, r"\A\$", "")
    return F.when(unsigned.rlike(r"\A[0-9]+(\.[0-9]{1,2})?\z"), unsigned.try_cast(AMOUNT_TYPE))


def to_boolean(value: Column) -> Column:
    """Exactly ``true`` or ``false``, else NULL."""
    return F.when(value == "true", F.lit(True)).when(value == "false", F.lit(False))


def typed(column: str, value: Column | None = None) -> Column:
    """The stored value of one purchase field."""
    raw = F.col(column) if value is None else value
    kind = STORED_TYPES[column]
    if isinstance(kind, IntegerType):
        return to_int(raw)
    if isinstance(kind, DateType):
        return to_strict_date(raw)
    if isinstance(kind, DecimalType):
        return to_amount(raw)
    if isinstance(kind, BooleanType):
        return to_boolean(raw)
    return raw


def violation(column: str, value: Column | None = None) -> Column:
    """The constraint one field breaks, as ``<column>:null|type|length``, or NULL."""
    raw = F.col(column) if value is None else value
    null_check = F.lit(None) if column in NULLABLE else F.when(raw.isNull(), F.lit(f"{column}:null"))
    if column in TEXT_LIMITS:
        other = F.when(F.length(raw) > TEXT_LIMITS[column], F.lit(f"{column}:length"))
    else:
        other = F.when(raw.isNotNull() & typed(column, raw).isNull(), F.lit(f"{column}:type"))
    return F.coalesce(null_check, other)


def violations(values: dict[str, Column] | None = None) -> Column:
    """All constraints a row breaks, in column order; empty when storable."""
    values = values or {}
    return F.array_compact(F.array(*[violation(c, values.get(c)) for c in STORED_TYPES]))


def typed_columns(values: dict[str, Column] | None = None) -> list[Column]:
    """The eleven stored columns, typed, named and in order."""
    values = values or {}
    return [typed(c, values.get(c)).cast(t).alias(c) for c, t in STORED_TYPES.items()]
