"""yyyyMMddHHmmss times stored as 14 digits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TS14_FORMAT = "yyyyMMddHHmmss"


def ts14_to_timestamp(text: Column | str) -> Column:
    """The 14-digit time read as UTC, NULL when it is not a valid calendar time.

    A literal zone suffix makes the result independent of the session time zone.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(TS14_FORMAT + "X"))


def is_ts14(text: Column | str) -> Column:
    """True when the text is exactly 14 ASCII digits forming a valid time."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.rlike(r"^[0-9]{14}\z") & ts14_to_timestamp(text).isNotNull(), F.lit(False))


def ts14_to_epoch_seconds(text: Column | str) -> Column:
    """Seconds since the epoch of a 14-digit UTC time (NULL when invalid)."""
    return F.unix_seconds(ts14_to_timestamp(text))


def ts14_number_to_epoch_seconds(ts14: str) -> Column:
    """Seconds since the epoch of a BIGINT ``yyyyMMddHHmmss`` column already known to be valid, read as UTC.

    Pure integer arithmetic (no text parsing), for values that passed
    :func:`is_ts14`.  ``ts14`` names the column.
    """

    def part(scale: int, modulo: int | None = 100) -> Column:
        expr = f"`{ts14}` div {scale}" if scale > 1 else f"`{ts14}`"
        return F.expr(f"CAST(({expr}) % {modulo} AS INT)" if modulo else f"CAST({expr} AS INT)")

    day = F.make_date(part(10**10, None), part(10**8), part(10**6))
    return F.unix_date(day).cast("bigint") * 86400 + part(10**4) * 3600 + part(10**2) * 60 + part(1)
