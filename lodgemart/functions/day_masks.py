"""Integer bitmasks representing sets of days within one month. Bit 0 is the first day of the month.

Overlapping stays are merged with `bit_or` and counted with `bit_count`. The aggregation state is
constant-size and partially aggregated before the shuffle, so occupancy needs no row per night, and a
listing with millions of stays still shuffles only one integer per month from each task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgemart.functions.columns import ColumnOrName, as_column
from lodgemart.functions.dates import day_of_week, month_of

WEEKLY_MASK = sum(1 << offset for offset in range(0, 31, 7))


def _shift_left(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftleft", value.cast("bigint"), num_bits)


def mask_between(first_day: ColumnOrName, last_day: ColumnOrName) -> Column:
    """Return the bitmask for `first_day` through `last_day`, inclusive. Both must be in the same month."""
    return _shift_left(F.lit(1), F.dayofmonth(last_day)) - _shift_left(
        F.lit(1), F.dayofmonth(first_day) - 1
    )


def weekday_mask(month_start: ColumnOrName, weekday: ColumnOrName) -> Column:
    """Return the bitmask of the days in a month that fall on `weekday`, a `day_of_week` number."""
    return _shift_left(
        F.lit(WEEKLY_MASK),
        F.pmod(as_column(weekday) - day_of_week(month_start), F.lit(7)),
    )


def count_days(mask: ColumnOrName, among: ColumnOrName | None = None) -> Column:
    """Count the days set in `mask`, optionally intersected with `among`. A null mask counts as zero."""
    day_bits = (
        as_column(mask)
        if among is None
        else as_column(mask).bitwiseAND(as_column(among))
    )
    return F.coalesce(F.bit_count(day_bits), F.lit(0)).cast("bigint")


def max_months_spanned(num_days: int) -> int:
    """Return an upper bound on the number of calendar months spanned by `num_days` consecutive days."""
    return 1 + math.ceil((num_days - 1) / 28)


def count_trailing_days(
    masks: Sequence[ColumnOrName], day: ColumnOrName, num_days: int
) -> Column:
    """Count the set days in the `num_days` window ending on `day`. `masks` is ordered from that month backward."""
    if num_days < 1 or len(masks) < max_months_spanned(num_days):
        raise ValueError(
            f"a window of {num_days} days doesn't always fit into {len(masks)} months"
        )
    window_start = F.date_sub(day, num_days - 1)
    counts = []
    for months_back, mask in enumerate(masks[: max_months_spanned(num_days)]):
        start_bit = F.least(
            F.greatest(
                F.datediff(window_start, F.add_months(month_of(day), -months_back)),
                F.lit(0),
            ),
            F.lit(31),
        )
        end_bit = F.lit(31) if months_back else F.dayofmonth(day)
        counts.append(
            count_days(
                mask,
                among=_shift_left(F.lit(1), end_bit) - _shift_left(F.lit(1), start_bit),
            )
        )
    return sum(counts[1:], counts[0])
