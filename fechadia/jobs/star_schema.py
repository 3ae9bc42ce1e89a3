"""A sales fact table and a customer dimension shared by all channels, loaded incrementally.

Channels assign customer ids independently, so the dimension's natural key is channel plus id.
The surrogate ``customer_key`` is assigned sequentially from the current maximum and never changes.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fechadia.functions.money import sales_total_or_zero
from fechadia.jobs.checks import require_empty
from fechadia.operators.ordered import add_global_running_sums
from fechadia.operators.skew import lookup_join
from fechadia.operators.summaries import reported_name
from fechadia.schemas import (
    AMOUNT,
    CUSTOMER_SCHEMA,
    DATE,
    BOOLEAN,
    INT,
    LONG,
    SALE_SCHEMA,
    STRING,
    record,
)
from fechadia.storage.datasets import (
    PartitionSizes,
    create_empty_df,
    collect_partition_sizes,
    collect_partition_names,
)
from fechadia.storage.revisions import RevisedTable
from fechadia.storage.workspace import checkpoint_to_workspace

CUSTOMER_DIM_SCHEMA = record(
    channel=STRING,
    cliente_id=LONG,
    customer_key=LONG,
    nome=STRING,
    placeholder=BOOLEAN,
    first_load=INT,
)
SALES_FACT_SCHEMA = record(
    channel=STRING,
    venda_id=LONG,
    customer_key=LONG,
    produto_id=LONG,
    valor=AMOUNT,
    data_venda=DATE,
)


class SalesWarehouse:
    """The ``customers`` dimension and the day-partitioned ``sales`` fact table under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.customers = RevisedTable(
            spark, f"{path}/customers", CUSTOMER_DIM_SCHEMA, "first_load"
        )
        self.sales = RevisedTable(
            spark, f"{path}/sales", record(*SALES_FACT_SCHEMA, load=INT)
        )

    def load(
        self,
        load: int,
        sales: Mapping[str, DataFrame],
        registers: Mapping[str, DataFrame],
    ) -> None:
        """Ingest a numbered load of sales and registers, both keyed by channel. Idempotent.

        A buyer who is unregistered or has a null id gets a placeholder member, which a later
        register fills in. Fails unless every fact in the load matches exactly one dimension member.
        """
        all_sales = self._of_all_channels(sales, SALE_SCHEMA)
        self.customers.begin()
        partition_sizes = None
        if not self.customers.has_applied(f"load-{load}"):
            buyers, partition_sizes = _get_buyers_and_partition_sizes(all_sales)
            self._add_members(
                load, buyers, self._of_all_channels(registers, CUSTOMER_SCHEMA)
            )
        key_lookup = _with_member_key(self.customers.read()).select(
            "member", "customer_key"
        )
        self.sales.append_load(
            lookup_join(all_sales, key_lookup, "member").to(SALES_FACT_SCHEMA),
            load,
            partition_sizes,
        )

        fact_keys = (
            self.sales.read()
            .filter(F.col("load") == load)
            .select("customer_key")
            .distinct()
        )
        members_by_key = fact_keys.join(key_lookup, "customer_key", "left").groupBy(
            "customer_key"
        )
        invalid_keys = members_by_key.agg(F.count("member").alias("members")).filter(
            "members <> 1"
        )
        require_empty(invalid_keys, "facts lack a single customer")

    def sales_per_member(self) -> DataFrame:
        """Return every dimension member with its ``sale_rows`` and ``total``, 0 if it has no facts."""
        facts = self.sales.read().groupBy("customer_key")
        metrics = facts.agg(
            F.count("*").alias("sale_rows"), sales_total_or_zero().alias("total")
        )
        members = self.customers.read().join(metrics, "customer_key", "left")
        return members.fillna(0, ["sale_rows", "total"]).select(
            *CUSTOMER_DIM_SCHEMA.names, "sale_rows", "total"
        )

    def _add_members(self, load: int, buyers: DataFrame, register: DataFrame) -> None:
        registered = register.dropna(subset=["cliente_id"]).withColumn(
            "listed", F.lit(True)
        )
        # Group by the join key alone to avoid a second shuffle when joining to the dimension.
        by_member = registered.unionByName(buyers, allowMissingColumns=True).groupBy(
            "member"
        )
        incoming = by_member.agg(
            *[F.first(name).alias(name) for name in ("channel", "cliente_id")],
            reported_name(F.max("nome")),
            (F.count("listed") == 0).alias("placeholder"),
        )
        dimension = _with_member_key(self.customers.read())
        existing = dimension.select(
            "member", "first_load", F.col("placeholder").alias("was_placeholder")
        )
        is_new = F.isnull("first_load")
        fills_placeholder = F.col("was_placeholder") & ~F.col("placeholder")
        changes = checkpoint_to_workspace(
            incoming.join(existing, "member", "left").filter(is_new | fills_placeholder)
        )

        max_key = dimension.agg(F.max("customer_key")).first()[0] or 0
        new_members = add_global_running_sums(
            changes.filter(is_new).select(incoming.columns), ["member"], {"n": F.lit(1)}
        )
        inserts = new_members.withColumns(
            {"customer_key": F.col("n") + max_key, "first_load": F.lit(load)}
        )

        name_updates = changes.filter(fills_placeholder).select(
            "member", F.col("nome").alias("new_name")
        )
        partitions = collect_partition_names(
            changes.filter(fills_placeholder), "first_load"
        )
        is_still_placeholder = F.col("placeholder") & F.isnull("new_name")
        updated = (
            _with_member_key(self.customers.read(partitions))
            .join(name_updates, "member", "left")
            .withColumns(
                {
                    "nome": F.coalesce("new_name", "nome"),
                    "placeholder": is_still_placeholder,
                }
            )
        )
        self.customers.revise(
            inserts.to(CUSTOMER_DIM_SCHEMA).union(updated.to(CUSTOMER_DIM_SCHEMA)),
            f"load-{load}",
        )

    def _of_all_channels(
        self, dfs_by_channel: Mapping[str, DataFrame], schema: StructType
    ) -> DataFrame:
        union_schema = record(*schema, channel=STRING)
        dfs = [
            df.withColumn("channel", F.lit(channel)).to(union_schema)
            for channel, df in dfs_by_channel.items()
        ]
        return _with_member_key(
            reduce(DataFrame.union, dfs, create_empty_df(self._spark, union_schema))
        )


def _get_buyers_and_partition_sizes(
    sales: DataFrame,
) -> tuple[DataFrame, PartitionSizes]:
    """Return the distinct buyers and the row count per day, in a single pass over ``sales``."""
    channel = F.col("channel")
    customer = F.col("cliente_id")
    day = F.col("data_venda")
    grouped = sales.groupingSets([[channel, customer], [day]], channel, customer, day)
    counts = checkpoint_to_workspace(grouped.count())
    # Every sale has a channel, so a null channel identifies the per-day grouping set.
    buyers = counts.filter(channel.isNotNull()).select(channel, customer)
    return _with_member_key(buyers), collect_partition_sizes(
        counts.filter(channel.isNull())
    )


def _with_member_key(df: DataFrame) -> DataFrame:
    """Add ``member``, a null-safe join key built from the channel and customer id."""
    customer_id = F.coalesce(F.col("cliente_id").cast("string"), F.lit(""))
    return df.withColumn("member", F.concat_ws(":", "channel", customer_id))
