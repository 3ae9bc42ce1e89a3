"""Catalog tables over published reports, for querying with SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fechadia.storage.filesystem import Location

_MONTHLY_BALANCE_SQL = """
SELECT produto_id,
       trunc(data_venda, 'month') AS month_start,
       CAST(sum(total_vendas_produto) AS DECIMAL(21, 2)) AS total,
       sum(quantidade_vendas_produto) AS quantidade,
       count(data_venda) AS sale_days,
       min_by(data_venda, struct(-total_vendas_produto, data_venda))
           FILTER (WHERE total_vendas_produto IS NOT NULL) AS best_day
FROM IDENTIFIER(:table)
GROUP BY ALL
"""


def create_report_table(
    spark: SparkSession, table: str, path: str, schema: StructType
) -> None:
    """Create an external table over a day-partitioned Parquet report. Dropping it keeps the files."""
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:table) ({schema.toDDL()}) USING parquet "
        "PARTITIONED BY (data_venda) LOCATION :path",
        args={"table": table, "path": Location(spark, path).absolute()},
    )
    refresh_report_partitions(spark, table)


def drop_report_table(spark: SparkSession, table: str) -> None:
    """Drop a table created by ``create_report_table`` from the catalog, keeping its files."""
    spark.sql("DROP TABLE IDENTIFIER(:table)", args={"table": table})


def refresh_report_partitions(spark: SparkSession, table: str) -> None:
    """Make the partitions and files published since the last refresh visible in ``table``."""
    spark.catalog.recoverPartitions(table)


def monthly_balance(spark: SparkSession, table: str) -> DataFrame:
    """Return the metrics and best day per product and month from the balance in ``table``."""
    return spark.sql(_MONTHLY_BALANCE_SQL, args={"table": table})
