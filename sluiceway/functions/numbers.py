"""Integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, monotonically_increasing_id

# ``monotonically_increasing_id`` starts each partition's IDs at a multiple of this value.
_IDS_PER_TASK = 1 << 33


def remainder(value: Column, divisor: int) -> Column:
    """Return the remainder with the sign of ``value``: -7 % 2 is -1, whereas ``pmod`` gives 1."""
    return value % divisor


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide using integer arithmetic, so the result stays exact beyond 2**53."""
    truncated_quotient = call_function("div", value, lit(divisor))
    return truncated_quotient - (remainder(value, divisor) < 0).cast("long")


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id() % _IDS_PER_TASK
