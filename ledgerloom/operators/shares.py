"""Share-of-total calculations."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def share_of_group_total(amount_col: str, *group_cols: str) -> Column:
    """Return each row's amount divided by its group total, or null if the total is zero.

    Intended for pre-aggregated data with few rows per group, such as one row per token in a period.
    """
    return F.try_divide(
        amount_col, F.sum(amount_col).over(Window.partitionBy(*group_cols))
    )
