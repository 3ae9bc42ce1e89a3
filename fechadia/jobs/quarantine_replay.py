"""A product balance with a quarantine whose parseable lines can be replayed later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fechadia.errors import DataCheckError
from fechadia.functions.figures import PRODUCT_METRICS
from fechadia.functions.money import from_cents, sum_or_zero
from fechadia.jobs.running_reports import RunningReport
from fechadia.operators.summaries import aggregate_by_product_day
from fechadia.schemas import INT, LONG, STRING, product_balance_schema, record
from fechadia.sources.sales_files import (
    parse_valid_sales,
    parse_sales,
    get_rejected_lines,
)
from fechadia.storage.datasets import collect_partition_names
from fechadia.storage.filesystem import Location
from fechadia.storage.revisions import RevisedTable

QUARANTINE_SCHEMA = record(
    linha_id=LONG, arquivo=STRING, texto=STRING, reason=STRING, load=INT
)

_COUNTERS = ("lines", "recovered_rows", "recovered_cents")
_REPLAY = "replay"


class QuarantinedBalance:
    """The ``balance`` and ``quarantine`` tables under ``path``. Every line is in exactly one.

    A replay updates the balance and then the quarantine under the same replay number. If it is
    interrupted in between, the next call finds that number only in the balance and updates just
    the quarantine.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = product_balance_schema(INT)
        self._balance = RunningReport(
            spark, f"{path}/balance", schema, PRODUCT_METRICS, _COUNTERS
        )
        self._quarantine = RevisedTable(
            spark, f"{path}/quarantine", QUARANTINE_SCHEMA, "load"
        )
        self._delivered = Location(spark, f"{path}/delivered")

    def balance(self) -> DataFrame:
        """Return the daily product balance, including ``recovered_rows`` and ``recovered_total``."""
        recovered_total = from_cents(F.col("recovered_cents")).alias("recovered_total")
        return self._balance.read().select(
            *product_balance_schema().names, "recovered_rows", recovered_total
        )

    def quarantine(self) -> DataFrame:
        return self._quarantine.read()

    def take_in(self, lines: DataFrame, load: int) -> None:
        """Merge a numbered load's valid lines into the balance and quarantine the rest. Idempotent."""
        if self._balance.has_added(self._next_replay(), _REPLAY):
            self.replay()
        count_file = self._delivered / str(load)
        if not self._balance.has_added(load):
            count_file.write_text(str(lines.count()))
        self._quarantine.append_load(
            get_rejected_lines(lines).to(QUARANTINE_SCHEMA), load
        )
        self._balance.add(load, _tallies(parse_valid_sales(lines), recovered=False))

    def replay(self) -> None:
        """Move quarantined lines with a parseable product, amount and date into the balance.

        This recovers refunds, for example. Only the affected partitions are rewritten. Fails unless
        the balance and quarantine then account for every input line.
        """
        replay_number = self._next_replay()
        self._quarantine.require_whole_loads()
        is_parseable = (
            F.isnotnull("produto_id") & F.isnotnull("valor") & F.isnotnull("data_venda")
        )
        recovered = parse_sales(self.quarantine(), "load").filter(is_parseable)
        if partitions := collect_partition_names(recovered, "load"):
            self._balance.add(
                replay_number, _tallies(recovered, recovered=True), _REPLAY
            )
            lines = parse_sales(
                self._quarantine.read(partitions), *QUARANTINE_SCHEMA.names
            )
            self._quarantine.revise(
                lines.filter(~is_parseable),
                f"{_REPLAY}-{replay_number}",
                vacated=partitions,
            )

        input_count = sum(
            int((self._delivered / load).read_text())
            for load in self._delivered.names()
        )
        booked_count = self._balance.read().agg(sum_or_zero("lines")).first()[0]
        if (
            booked_count + (quarantined_count := self.quarantine().count())
            != input_count
        ):
            raise DataCheckError(
                f"of {input_count} lines, {booked_count} are booked and {quarantined_count} quarantined"
            )

    def _next_replay(self) -> int:
        self._quarantine.begin()
        return len(self._quarantine.numbers(f"{_REPLAY}-")) + 1


def _tallies(sales: DataFrame, recovered: bool) -> DataFrame:
    """Aggregate sales by product and day, adding the line and recovery counters.

    Every booked line has an amount, so ``amounts`` is also the line count.
    """
    counters = (
        F.col("amounts"),
        F.col("amounts") * int(recovered),
        F.col("cents") * int(recovered),
    )
    return aggregate_by_product_day(sales).withColumns(dict(zip(_COUNTERS, counters)))
