"""String formatting for timestamps and numbers. Trip ids are hashes of these strings, so the formats must be stable."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_format,
    lit,
    replace,
    substring,
    unix_micros,
    when,
)


def format_iso_timestamp(timestamp: Column, separator: str = "T") -> Column:
    """``2024-01-15T10:30:00``, with six fraction digits unless they are all zero."""
    seconds_format = f"yyyy-MM-dd'{separator}'HH:mm:ss"
    is_whole_second = unix_micros(timestamp) % 1_000_000 == 0
    return when(is_whole_second, date_format(timestamp, seconds_format)).otherwise(
        date_format(timestamp, f"{seconds_format}.SSSSSS")
    )


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format ``number`` to ``decimals`` places, using half-even rounding on its exact binary value.

    For example, 2.675 gives ``2.67``. Both ``format_string`` and a decimal cast round the printed value to ``2.68``.
    """
    pattern = lit(f"0.{'0' * decimals}".rstrip("."))
    return replace(
        call_function("format_number", number, pattern), lit("\N{INFINITY}"), lit("inf")
    )


def format_money(amount: Column) -> Column:
    """Format ``amount`` like ``format_fixed_point`` with two decimals, staying exact over the whole bigint range.

    At 2**45 and above, an amount has more digits than Spark prints, so the integer part and cents are formatted
    separately.
    """
    abs_amount = F.abs(amount)
    large_amount_str = concat(
        amount.try_cast("bigint").cast("string"),
        substring(format_fixed_point(abs_amount % 1, 2), 2, 3),
    )
    return coalesce(
        when(abs_amount >= 2.0**45, large_amount_str), format_fixed_point(amount, 2)
    )


def format_shortest(number: Column) -> Column:
    """Format ``number`` as the shortest string that round-trips, with infinities as in ``format_fixed_point``."""
    return replace(number.cast("string"), lit("Infinity"), lit("inf"))
