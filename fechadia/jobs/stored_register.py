"""The stored customer register, which supports merging changes out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fechadia.operators.register import (
    CUSTOMER_STATE_SCHEMA,
    changes_to_states,
    get_latest_states,
    register_to_states,
)
from fechadia.schemas import CUSTOMER_SCHEMA, INT, record
from fechadia.storage.datasets import files_by_size
from fechadia.storage.revisions import RevisedTable

# The two partitions: one state per customer as of the last compaction, and the states merged since.
_BASE, _RECENT = 0, 1


class StoredRegister:
    """A merge-on-read table of customer states at ``path``.

    A merge appends new states without reading or rewriting existing ones. Readers select each
    customer's latest state, and ``compact`` drops the superseded ones.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = RevisedTable(
            spark, path, record(*CUSTOMER_STATE_SCHEMA, tier=INT), "tier"
        )

    def states(self) -> DataFrame:
        """Return the latest state of every customer, including deleted ones."""
        return get_latest_states(self._table.read())

    def customers(self) -> DataFrame:
        """Return the current register; ``alterado_em`` is null for customers who never changed."""
        return (
            self.states()
            .filter(~F.col("deleted"))
            .select(*CUSTOMER_SCHEMA.names, "alterado_em")
        )

    def seed(self, register: DataFrame) -> None:
        """Store the initial snapshot of the register, one row per id."""
        self._merge(register_to_states(register), _BASE)

    def merge_changes(self, changes: DataFrame) -> None:
        """Merge change log entries: inserts, updates and deletes. Idempotent."""
        self._merge(changes_to_states(changes), _RECENT)

    def compact(self) -> None:
        """Rewrite the register as one state per customer."""
        self._table.begin()
        latest = self.states().withColumn("tier", F.lit(_BASE))
        self._table.revise(latest, vacated=self._table.folders())

    def _merge(self, states: DataFrame, tier: int) -> None:
        """Append each customer's latest state in ``states`` to ``tier``.

        A duplicate append, e.g. on retry, is harmless; the checksum only avoids a redundant write.
        """
        self._table.begin()
        row_hash = F.xxhash64(F.to_json(F.struct(*CUSTOMER_STATE_SCHEMA.names)))
        count, checksum = states.agg(
            F.count("*"), F.sum(row_hash.cast("decimal(20)"))
        ).first()
        if count and not self._table.has_applied(
            revision := f"states-{count}-{checksum}"
        ):
            latest = get_latest_states(states).to(CUSTOMER_STATE_SCHEMA)
            self._table.append(latest.withColumn("tier", F.lit(tier)), files_by_size)
            self._table.record(revision)
