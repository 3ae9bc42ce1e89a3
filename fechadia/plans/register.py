"""Customer register queries: upserts, name history and entity resolution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fechadia.functions.dates import arrival_period_filters
from fechadia.jobs.stored_register import StoredRegister
from fechadia.operators.identity import resolve_customer_identities
from fechadia.operators.register import (
    name_history,
    standardize_register,
    build_summary_as_of,
)
from fechadia.plans.common_sql import LATEST_CHANGES_SQL, UNIDENTIFIED_SQL, metrics_sql
from fechadia.sources.tables import read_table
from fechadia.storage.datasets import publish, read_published
from fechadia.storage.workspace import new_workspace_path


def register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the register, merge its change log in two loads, and return the stored customers."""
    changes = read_table(spark, data_dir, "clientes_alteracoes")
    register = StoredRegister(spark, new_workspace_path(spark, "register"))
    register.seed(read_table(spark, data_dir, "clientes"))
    for period_filter in arrival_period_filters(date(2023, 7, 1)):
        register.merge_changes(changes.filter(period_filter))
    return register.customers()


REGISTER_UPSERT_SQL = f"""
SELECT cliente_id, nome, data_nascimento, alterado_em FROM {LATEST_CHANGES_SQL}
WHERE operacao <> 'D'
UNION ALL
SELECT *, NULL FROM clientes ANTI JOIN clientes_alteracoes USING (cliente_id)
WHERE cliente_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cliente_id ORDER BY nome DESC NULLS LAST, data_nascimento DESC NULLS LAST) = 1
"""


def register_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customer names with their validity periods (SCD Type 2) and read the table back."""
    register = read_table(spark, data_dir, "clientes")
    output_path = new_workspace_path(spark, "name-history")
    history = name_history(register, read_table(spark, data_dir, "clientes_alteracoes"))
    publish(history, output_path)
    return read_published(spark, output_path, history.schema)


REGISTER_NAME_HISTORY_SQL = """
WITH states AS (
    SELECT cliente_id, alterado_em, operacao <> 'D' AS present, if(present, nome, NULL) AS nome
    FROM clientes_alteracoes
    QUALIFY row_number() OVER (PARTITION BY cliente_id, alterado_em ORDER BY alteracao_id DESC) = 1
    UNION ALL
    SELECT cliente_id, NULL, true, max(nome) FROM clientes WHERE cliente_id IS NOT NULL GROUP BY 1
), turns AS (
    FROM states WINDOW w AS (PARTITION BY cliente_id ORDER BY alterado_em NULLS FIRST)
    QUALIFY present <> lag(present, 1, false) OVER w OR nome IS DISTINCT FROM lag(nome) OVER w
)
SELECT cliente_id, (sum(present::INT) OVER w)::INT AS period_no, nome,
       alterado_em AS valid_from, lead(alterado_em) OVER w AS valid_to
FROM turns WINDOW w AS (PARTITION BY cliente_id ORDER BY alterado_em NULLS FIRST)
QUALIFY present
"""


def customer_summary_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily customer summary using each customer's name as of the sale date."""
    return build_summary_as_of(
        read_table(spark, data_dir, "vendas"),
        read_table(spark, data_dir, "clientes"),
        read_table(spark, data_dir, "clientes_alteracoes"),
    )


CUSTOMER_SUMMARY_AS_OF_SQL = f"""
WITH days AS (SELECT cliente_id, data_venda, {metrics_sql()} FROM vendas GROUP BY 1, 2),
registered AS (SELECT cliente_id, max(nome) AS nome FROM clientes GROUP BY 1)
SELECT d.cliente_id,
       coalesce(CASE WHEN c.operacao IS NULL THEN r.nome WHEN c.operacao <> 'D' THEN c.nome END,
                {UNIDENTIFIED_SQL}) AS nome,
       d.* EXCLUDE (cliente_id)
FROM days d
LEFT JOIN registered r ON r.cliente_id = d.cliente_id
LEFT JOIN clientes_alteracoes c
       ON c.cliente_id = d.cliente_id AND c.alterado_em::DATE <= d.data_venda
QUALIFY row_number() OVER (
    PARTITION BY d.cliente_id, d.data_venda ORDER BY c.alterado_em DESC, c.alteracao_id DESC) = 1
"""


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids by person using fuzzy matching, and include each person's sales."""
    return resolve_customer_identities(
        read_table(spark, data_dir, "clientes"), read_table(spark, data_dir, "vendas")
    )


def register_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize names and parse birth dates, with a status explaining missing or invalid dates."""
    return standardize_register(
        read_table(spark, data_dir, "clientes"), as_of=date(2023, 12, 31)
    )


REGISTER_STANDARDIZE_SQL = r"""
WITH parsed AS (
    SELECT *, trim(data_nascimento, ' ') AS typed,
           CASE WHEN typed SIMILAR TO '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}' AND typed NOT LIKE '%0000%'
                THEN try_strptime(typed, ['%Y-%m-%d', '%d/%m/%Y'])::DATE END AS born,
           CASE WHEN coalesce(typed, '') = '' THEN 'missing' WHEN born IS NULL THEN 'unreadable'
                WHEN born = '1900-01-01' THEN 'filler' WHEN born > '2023-12-31' THEN 'future'
                WHEN typed LIKE '%/%' THEN 'reformatted' ELSE 'ok' END AS birth_status
    FROM clientes
)
SELECT cliente_id,
       nullif(nfc_normalize(trim(regexp_replace(nome, '[\s\v]+', ' ', 'g'), ' ')), '') AS nome,
       if(birth_status IN ('ok', 'reformatted'), born, NULL) AS data_nascimento, birth_status
FROM parsed
"""
