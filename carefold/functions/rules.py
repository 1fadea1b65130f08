"""Column rules used by documents and reports.

All are built-in Spark expressions, so they run inside whole-stage code
generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Licensing regulators whose pricing rule differs from the default.
PACK_PRICED_REGULATOR = "DHA"
UNIT_PRICED_REGULATOR = "HAAD"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_double(col) -> Column:
    """Amount as the nearest double; NULL (or unparsable text) gives NULL."""
    return _c(col).try_cast("double")


def format_timestamp(col) -> Column:
    """``yyyy/MM/dd HH:mm:ss`` text; the fraction of a second is dropped, not rounded.

    Made from the value's own text: a timestamp without zone keeps its wall-clock
    time, even one that the session's zone skips.
    """
    return F.translate(F.substring(_c(col).cast("string"), 1, 19), "-", "/")


def approval_status(payment) -> Column:
    """``Approved`` when the payer paid something, else ``Rejected`` (also for NULL)."""
    return F.when(_c(payment) > 0, F.lit("Approved")).otherwise(F.lit("Rejected"))


def fully_approved(net, payment, share) -> Column:
    """``Yes`` when net = payment + patient share in exact decimals, else ``No``.

    Apply before any cast to double: 0.1 + 0.2 is not 0.3 in doubles.
    """
    return F.when(_c(net) == _c(payment) + _c(share), F.lit("Yes")).otherwise(F.lit("No"))


def or_default(col, default) -> Column:
    """``col``, or ``default`` when it is NULL."""
    fallback = default if isinstance(default, Column) else F.lit(default)
    return F.coalesce(_c(col), fallback)


def dispensed_units(regulator, quantity, pack) -> Column:
    """Units dispensed, by the provider's licensing regulator.

    With q = quantity or 1 and g = pack size or 1: DHA gives q / g (NULL when
    g is 0), HAAD gives q, any other regulator (or none) the quantity as is.
    """
    q = or_default(quantity, 1)
    g = or_default(pack, 1)
    return (
        F.when(_c(regulator) == PACK_PRICED_REGULATOR, F.try_divide(q, g))
        .when(_c(regulator) == UNIT_PRICED_REGULATOR, q)
        .otherwise(_c(quantity))
        .cast("double")
    )


def dispensed_value(regulator, quantity, pack, price) -> Column:
    """Value dispensed, by the provider's licensing regulator, packs rounded up.

    DHA gives price * ceil(q / g) (NULL when g is 0), HAAD price * ceil(q),
    others price * q.  The quotient of two decimal(18,4) values is exact to
    20 places, finer than any non-zero fraction it can have, so its ceiling
    is the exact one.
    """
    q = or_default(quantity, 1)
    g = or_default(pack, 1)
    p = _c(price)
    return (
        F.when(_c(regulator) == PACK_PRICED_REGULATOR, (p * F.ceil(F.try_divide(q, g))).cast("double"))
        .when(_c(regulator) == UNIT_PRICED_REGULATOR, (p * F.ceil(q)).cast("double"))
        .otherwise((p * q).cast("double"))
    )
