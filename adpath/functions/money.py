"""Exact money sums.

Summing doubles gives last digits that depend on the order rows arrive in, so
two runs of one report can disagree. Costs are summed as decimals, which is
exact and order independent, and the total is returned as a double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Room for 22 integer digits and 6 decimals per value; the sum widens to 38.
MONEY_DECIMAL = "decimal(28,6)"


def exact_sum(cost: Column) -> Column:
    """Decimal sum of the non-null values; NULL when there are none."""
    return F.sum(cost.cast(MONEY_DECIMAL))


def exact_sum_double(cost: Column) -> Column:
    return exact_sum(cost).cast("double")
