"""Input tables, each stored as a ``<name>.parquet`` file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession

from fechadia import schemas

TABLE_SCHEMAS = {
    "vendas": schemas.RECEIVED_SALE_SCHEMA,
    "vendas_txt": schemas.SALES_LINE_SCHEMA,
    "vendas_ajustes": schemas.ADJUSTMENT_SCHEMA,
    "clientes": schemas.CUSTOMER_SCHEMA,
    "clientes_csv": schemas.REGISTER_LINE_SCHEMA,
    "clientes_alteracoes": schemas.CUSTOMER_CHANGE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
