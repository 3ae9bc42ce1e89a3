"""Incremental updates of both daily reports from sales files added since the last load."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fechadia.functions.figures import (
    CUSTOMER_METRICS,
    PRODUCT_METRICS,
    merge_partial_aggs,
    finalize_metrics,
)
from fechadia.functions.layout import SALES_LAYOUT, FixedWidthLayout
from fechadia.operators.skew import lookup_join
from fechadia.operators.summaries import (
    BALANCE_KEYS,
    SUMMARY_KEYS,
    join_register_names,
    aggregate_for_reports,
)
from fechadia.schemas import (
    DATE,
    BOOLEAN,
    INT,
    LONG,
    STRING,
    customer_summary_schema,
    product_balance_schema,
    record,
)
from fechadia.sources.lines import read_lines
from fechadia.sources.sales_files import parse_valid_sales
from fechadia.storage.batch_log import BatchLog, collect_distinct_days
from fechadia.storage.datasets import OverwriteMode, publish, read_published
from fechadia.storage.filesystem import Location
from fechadia.storage.workspace import checkpoint_to_workspace

LOADED_SUMMARY = record(*customer_summary_schema(INT), last_load=INT)
LOADED_BALANCE = record(*product_balance_schema(INT), last_load=INT)

_PATTERN_SIGNS = re.compile(r"[][{}*?\\]")
_FILE = record(arquivo=STRING)
_TALLY = record(
    cliente_id=INT,
    produto_id=INT,
    data_venda=DATE,
    of_customer=BOOLEAN,
    cents=LONG,
    ids=LONG,
    amounts=LONG,
)


@dataclass(frozen=True)
class IncrementalReports:
    """Both daily reports as Parquet, plus the state used to skip already ingested files.

    Each load stores its file names, daily partial aggregates and two markers under ``state_path``:
    *taken* once that state is fully written, and *published* once the reports include it. A load
    interrupted before the first marker has no effect; one interrupted between the two is published
    by the next load.
    """

    spark: SparkSession
    state_path: str
    summary_path: str
    balance_path: str
    layout: FixedWidthLayout = SALES_LAYOUT
    files_per_load: int = 100_000

    def load_lines(
        self, lines: DataFrame, register: DataFrame, load: int = 1
    ) -> int | None:
        """Ingest the valid lines of every new ``arquivo`` and refresh the affected days.

        Returns the load number (the next available one, at least ``load``), or None if there are
        no new files.
        """
        new_files = checkpoint_to_workspace(
            self._new(lines.select("arquivo").distinct())
        )
        ingested_load = None
        if not new_files.isEmpty():
            ingested_load = self._take_in(
                new_files, lookup_join(lines, new_files, "arquivo", "semi"), load
            )
        self._publish(register)
        return ingested_load

    def load_files(
        self, sales_path: str, register: DataFrame, load: int = 1
    ) -> int | None:
        """Like ``load_lines``, for a directory or glob. Already ingested files aren't opened.

        New files are deduplicated by name, keeping the path that sorts first. A backlog is
        processed in loads of ``files_per_load`` files, and the last load number is returned.
        """
        listing = self.spark.read.format("binaryFile").load(sales_path)
        candidate_files = listing.select("path", "_metadata.file_name").toDF(
            "path", "arquivo"
        )
        unique_files = candidate_files.groupBy("arquivo").agg(
            F.min("path").alias("path")
        )
        ingested_load, paths = None, None
        while paths is None or len(paths) == self.files_per_load:
            new_files = checkpoint_to_workspace(
                self._new(unique_files).orderBy("arquivo").limit(self.files_per_load)
            )
            paths = [
                _PATTERN_SIGNS.sub(r"\\\g<0>", file.path)
                for file in new_files.collect()
            ]
            if paths:
                ingested_load = self._take_in(
                    new_files, read_lines(self.spark, paths), load
                )
        self._publish(register)
        return ingested_load

    def files_taken(self) -> DataFrame:
        """Return the name (``arquivo``) of every file ingested so far."""
        partitions = [f"load={load}" for load in self._marked("taken")]
        return read_published(
            self.spark, f"{self.state_path}/files", _FILE, folders=partitions
        )

    def _new(self, candidate_files: DataFrame) -> DataFrame:
        return candidate_files.join(self.files_taken(), "arquivo", "anti")

    def _take_in(self, new_files: DataFrame, lines: DataFrame, load: int) -> int:
        next_load = max(self._marked("taken"), default=0) + 1
        load = max(load, next_load)
        self._tallies().compact(before=next_load)
        self._tallies().write(
            load, aggregate_for_reports(parse_valid_sales(lines, layout=self.layout))
        )
        publish(new_files.select("arquivo"), f"{self.state_path}/files/load={load}")
        self._mark("taken", load)
        return load

    def _publish(self, register: DataFrame) -> None:
        ingested_loads = self._marked("taken")
        pending_loads = ingested_loads - self._marked("published")
        if not pending_loads:
            return
        batch_log = self._tallies()
        affected_days = checkpoint_to_workspace(
            batch_log.read()
            .filter(F.col("batch").isin(pending_loads))
            .groupBy("data_venda")
            .agg(F.max("batch").cast("int").alias("last_load"))
        )
        # ``affected_days`` has one small row per calendar day, so it is safe to broadcast.
        partial_aggs = (
            batch_log.read(collect_distinct_days(affected_days))
            .filter(F.col("batch").isin(ingested_loads))
            .groupBy("of_customer", "cliente_id", "produto_id", "data_venda")
            .agg(*merge_partial_aggs())
            .join(F.broadcast(affected_days), "data_venda")
        )
        customer_aggs = join_register_names(
            partial_aggs.filter(F.col("of_customer")), register
        )
        summary = customer_aggs.select(
            *SUMMARY_KEYS, *finalize_metrics(CUSTOMER_METRICS), "last_load"
        )
        balance = partial_aggs.filter(~F.col("of_customer")).select(
            *BALANCE_KEYS, *finalize_metrics(PRODUCT_METRICS), "last_load"
        )
        publish(summary, self.summary_path, replace=OverwriteMode.WRITTEN_FOLDERS)
        publish(balance, self.balance_path, replace=OverwriteMode.WRITTEN_FOLDERS)
        for load in sorted(pending_loads):
            self._mark("published", load)

    def _tallies(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.state_path}/tallies", _TALLY)

    def _marked(self, stage: str) -> set[int]:
        return set(map(int, Location(self.spark, f"{self.state_path}/{stage}").names()))

    def _mark(self, stage: str, load: int) -> None:
        Location(self.spark, f"{self.state_path}/{stage}/{load}").touch()
