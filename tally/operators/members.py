"""What members did before and after: earlier purchases and returning customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.audit import conform_purchases, storable_purchases


def status_as_of(requests: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each stored request beside the member's last purchase of an earlier day.

    ``requests`` has typed purchase columns, ``purchases`` raw export rows, of which those
    count that can be stored and have a date.  Both sides are reduced to one row per member
    and day before days are put in order, so a member with very many purchases or requests
    fills no more than one row for each day of the calendar.
    """
    # One number per row, so that the lowest line is found without sorting.
    vip_code = F.when(F.col("vip"), 1).otherwise(0)
    dated = conform_purchases(purchases).where((F.size("violations") == 0) & F.col("date").isNotNull())
    bought = dated.groupBy("member_id", "date").agg(F.min(F.col("line_id") * 2 + vip_code).alias("first_line"))
    asked = requests.where("date is not null").select("member_id", "date").distinct()
    days = (
        bought.unionByName(asked, allowMissingColumns=True)
        .groupBy("member_id", "date")
        .agg(F.max("first_line").alias("first_line"))
    )
    earlier = Window.partitionBy("member_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("first_line").isNotNull(), F.struct("date", "first_line")), ignorenulls=True).over(earlier)
    known = days.select("member_id", "date", last.alias("last")).where("last is not null")
    return requests.join(known, ["member_id", "date"], "left").select(
        "line_id",
        "member_id",
        "date",
        "vip",
        F.col("last.date").alias("last_date"),
        (F.pmod("last.first_line", F.lit(2)) == 1).alias("last_vip"),
    )


def retention(purchases: DataFrame) -> DataFrame:
    """Members by month of their first purchase who buy again in each later month.

    Only rows count that can be stored and have a date.  ``members`` at ``months_later`` 0
    are all members who started in ``first_month``.
    """
    month = F.trunc("date", "month").alias("month")
    active = storable_purchases(purchases).where("date is not null").select("member_id", month).distinct()
    firsts = active.groupBy("member_id").agg(F.min("month").alias("first_month"))
    later = F.months_between("month", "first_month").cast("int").alias("months_later")
    return active.join(firsts, "member_id").groupBy("first_month", later).agg(F.count(F.lit(1)).alias("members"))
