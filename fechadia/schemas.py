"""Explicit schemas for the input tables and published reports. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(21, 2)
TICKET = DecimalType(11, 2)


def record(*base_fields: StructField, **fields: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by nullable ``fields``."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in fields.items())]
    )


SALE_SCHEMA = record(
    venda_id=LONG, cliente_id=LONG, produto_id=LONG, valor=AMOUNT, data_venda=DATE
)
FILE_SALE_SCHEMA = record(
    venda_id=INT, cliente_id=INT, produto_id=INT, valor=AMOUNT, data_venda=DATE
)
RECEIVED_SALE_SCHEMA = record(*SALE_SCHEMA, recebido_em=TIMESTAMP_NTZ)
SALES_LINE_SCHEMA = record(
    linha_id=LONG,
    origem_id=LONG,
    arquivo=STRING,
    recebido_em=TIMESTAMP_NTZ,
    texto=STRING,
)
ADJUSTMENT_SCHEMA = record(
    ajuste_id=LONG,
    venda_id=LONG,
    operacao=STRING,
    valor=AMOUNT,
    data_venda=DATE,
    ajustado_em=TIMESTAMP_NTZ,
    recebido_em=TIMESTAMP_NTZ,
)

CUSTOMER_SCHEMA = record(cliente_id=LONG, nome=STRING, data_nascimento=STRING)
REGISTER_LINE_SCHEMA = record(linha_id=LONG, texto=STRING)
CUSTOMER_CHANGE_SCHEMA = record(
    alteracao_id=LONG,
    cliente_id=LONG,
    operacao=STRING,
    nome=STRING,
    data_nascimento=STRING,
    alterado_em=TIMESTAMP_NTZ,
    recebido_em=TIMESTAMP_NTZ,
)

# The ``operacao`` code for a cancelled sale or deleted customer; other codes write the new data.
DELETE = "D"


def customer_summary_schema(id_type: DataType = LONG) -> StructType:
    """Return the daily customer summary schema. IDs are 32-bit for fixed-width file sources."""
    return record(
        cliente_id=id_type,
        nome=STRING,
        data_venda=DATE,
        total_vendas=TOTAL,
        quantidade_vendas=LONG,
        ticket_medio=TICKET,
    )


def product_balance_schema(id_type: DataType = LONG) -> StructType:
    """Return the daily product balance schema. IDs are 32-bit for fixed-width file sources."""
    return record(
        produto_id=id_type,
        data_venda=DATE,
        total_vendas_produto=TOTAL,
        quantidade_vendas_produto=LONG,
        ticket_medio_produto=TICKET,
    )
