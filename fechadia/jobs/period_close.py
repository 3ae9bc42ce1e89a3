"""The monthly close: a journal in which closed periods are immutable.

A period is a calendar month in which data was received. Late-arriving sales and corrections are
booked in their arrival period, against the sale month they apply to.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fechadia.functions.dates import arrival_month, received_before
from fechadia.functions.money import from_cents, sum_or_zero, to_cents
from fechadia.operators.corrections import compute_bookings_by_period
from fechadia.schemas import DATE, BOOLEAN, LONG, TOTAL, record
from fechadia.storage.batch_log import collect_distinct_days
from fechadia.storage.revisions import RevisedTable
from fechadia.storage.workspace import checkpoint_to_workspace

JOURNAL_SCHEMA = record(
    period_start=DATE,
    produto_id=LONG,
    month_start=DATE,
    total_change=TOTAL,
    count_change=LONG,
    total_after=TOTAL,
    count_after=LONG,
    prior_period=BOOLEAN,
)

_GROUP_KEYS = ["produto_id", "month_start"]
# Revision name prefix for closes, followed by the ordinal of the last closed period's start date.
_CLOSED_PREFIX = "closed-"


class PeriodJournal:
    """The journal at ``path``, partitioned by period."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = RevisedTable(spark, path, JOURNAL_SCHEMA, "period_start")

    def read(self) -> DataFrame:
        """Return one entry per period, product and sale month whose metrics changed in that close."""
        return self._table.read()

    def close(
        self, sales: DataFrame, adjustments: DataFrame, before: date | None = None
    ) -> list[date]:
        """Close all open periods, or those before the month of ``before``; return their start dates.

        Scans the sales once, regardless of the number of periods. A new row whose arrival time
        falls in a closed period is booked in the first open one.
        """
        self._table.begin()
        if before:
            before_cutoff = received_before(before.replace(day=1))
            sales, adjustments = sales.filter(before_cutoff), adjustments.filter(
                before_cutoff
            )
        period = arrival_month()
        if last_closed_ordinal := max(self._table.numbers(_CLOSED_PREFIX), default=0):
            last_closed = date.fromordinal(last_closed_ordinal)
            # This check stops at the first new row and lets a repeated close return early.
            new_arrivals = [
                df.filter(period > last_closed).select(period)
                for df in (adjustments, sales)
            ]
            if not any(arrivals.take(1) for arrivals in new_arrivals):
                return []
            period = F.when(period < last_closed, last_closed).otherwise(period)
        totals = checkpoint_to_workspace(
            compute_bookings_by_period(sales, adjustments, period)
            .groupBy("period_start", *_GROUP_KEYS)
            .agg(F.sum("cents").alias("cents"), F.sum("ids").alias("ids"))
        )
        months = map(date.fromisoformat, collect_distinct_days(totals, "period_start"))
        open_periods = sorted(
            month for month in months if month.toordinal() > last_closed_ordinal
        )
        if open_periods:
            entries = self._entries(totals, open_periods[0])
            self._table.revise(
                entries, f"{_CLOSED_PREFIX}{open_periods[-1].toordinal()}"
            )
        return open_periods

    def _entries(self, bookings: DataFrame, first_open: date) -> DataFrame:
        """Build entries, rolling history into the first open period net of what is already booked."""
        booked = self.read().select(
            F.lit(first_open).alias("period_start"),
            *_GROUP_KEYS,
            to_cents(F.col("total_change")).alias("booked_cents"),
            F.col("count_change").alias("booked_ids"),
        )
        totals = (
            bookings.withColumn(
                "period_start", F.greatest("period_start", F.lit(first_open))
            )
            .unionByName(booked, allowMissingColumns=True)
            .groupBy("period_start", *_GROUP_KEYS)
            .agg(
                *[
                    sum_or_zero(c).alias(c)
                    for c in ("cents", "ids", "booked_cents", "booked_ids")
                ]
            )
        )
        running_window = Window.partitionBy(_GROUP_KEYS).orderBy("period_start")
        entries = totals.select(
            "period_start",
            *_GROUP_KEYS,
            from_cents(F.col("cents") - F.col("booked_cents")).alias("total_change"),
            (F.col("ids") - F.col("booked_ids")).alias("count_change"),
            from_cents(F.sum("cents").over(running_window)).alias("total_after"),
            F.sum("ids").over(running_window).alias("count_after"),
            (F.col("month_start") < F.col("period_start"))
            .eqNullSafe(True)
            .alias("prior_period"),
        )
        return entries.filter("total_change <> 0 OR count_change <> 0")
