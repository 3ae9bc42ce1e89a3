"""DuckDB SQL fragments shared by the reference queries."""

UNIDENTIFIED_SQL = "'Não Identificado'"
MONTH_SQL = "date_trunc('month', data_venda)::DATE"


def money_sql(value: str) -> str:
    """Return SQL that casts ``value`` to the decimal type used for totals."""
    return f"({value})::DECIMAL(21, 2)"


def average_sql(total: str, count: str, precision: int = 11) -> str:
    """Return SQL for ``total / count``, rounded half away from zero to cents.

    Uses integer arithmetic. The result is null when ``count`` is zero.
    """
    cents = f"(({total}) * 100)::HUGEINT"
    rounded = (
        f"sign({cents}) * ((2 * abs({cents}) + ({count})) // (2 * nullif({count}, 0)))"
    )
    return f"(({rounded})::DECIMAL(30, 0) * 0.01)::DECIMAL({precision}, 2)"


def metrics_sql(suffix: str = "") -> str:
    """Return SQL aggregates for the sales total, sale count and average ticket."""
    return f"""{money_sql("sum(valor)")} AS total_vendas{suffix},
        count(venda_id) AS quantidade_vendas{suffix},
        {average_sql("sum(valor)", "count(valor)")} AS ticket_medio{suffix}"""


def summary_sql(sales: str = "vendas", register: str = "clientes") -> str:
    """Return SQL for the daily customer summary, joining before aggregating."""
    return f"""(
        SELECT s.cliente_id, coalesce(r.nome, {UNIDENTIFIED_SQL}) AS nome, s.data_venda,
               {metrics_sql()}
        FROM {sales} s LEFT JOIN {register} r ON s.cliente_id = r.cliente_id
        GROUP BY 1, 2, 3)"""


def balance_sql(sales: str = "vendas") -> str:
    """Return SQL for the daily product balance."""
    return f"(SELECT produto_id, data_venda, {metrics_sql('_produto')} FROM {sales} GROUP BY 1, 2)"


def record_sql(id_width: int) -> str:
    """Return SQL that formats a sale as a fixed-width record.

    Values must fit their field widths. The result is null if any field is null.
    """
    id_formats = f"%0{id_width}d" * 3
    return f"""printf('{id_formats}%08d%04d%02d%02d', venda_id, cliente_id, produto_id,
        (valor * 100)::BIGINT, year(data_venda), month(data_venda), day(data_venda))"""


def _number_sql(start: int, width: int) -> str:
    text = f"substr(texto, {start}, {width})"
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN trim({text})::INT END"


_SALE_DATE_SQL = """
    CASE WHEN regexp_full_match(substr(texto, 24, 8), '[0-9]{8}') AND substr(texto, 24, 4) <> '0000'
         THEN try_strptime(substr(texto, 24, 8), '%Y%m%d')::DATE END"""

# Every fixed-width line with its parsed fields and the first strict validation check it fails.
PARSED_LINES_SQL = f"""(
    SELECT *,
           {_number_sql(1, 5)} AS venda_id,
           {_number_sql(6, 5)} AS cliente_id,
           {_number_sql(11, 5)} AS produto_id,
           ({_number_sql(16, 8)} * 0.01)::DECIMAL(10, 2) AS valor,
           {_SALE_DATE_SQL} AS data_venda,
           CASE WHEN length(texto) <> 31 THEN 'length'
                WHEN NOT regexp_full_match(texto, '[0-9]*') THEN 'digits'
                WHEN data_venda IS NULL THEN 'date' END AS reason
    FROM vendas_txt)"""

VALID_LINES_SQL = f"(FROM {PARSED_LINES_SQL} WHERE reason IS NULL)"

# Every CSV record in the register, with its field count.
REGISTER_RECORDS_SQL = """(
    SELECT linha_id, texto, len(fields) AS field_count,
           CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+')
                THEN try_cast(fields[1] AS INT) END AS cliente_id,
           nullif(fields[2], '') AS nome,
           nullif(fields[3], '') AS data_nascimento
    FROM (
        SELECT *, [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                   FOR f IN regexp_extract_all(texto || ',', '((?:"[^"]*")+|[^,]*),', 1)] AS fields
        FROM clientes_csv
        WHERE texto <> 'cliente_id,nome,data_nascimento' AND trim(texto, ' ') <> ''))"""

LATEST_CHANGES_SQL = """(
    FROM clientes_alteracoes
    QUALIFY row_number() OVER (
        PARTITION BY cliente_id ORDER BY alterado_em DESC, alteracao_id DESC) = 1)"""

LATEST_ADJUSTMENTS_SQL = """(
    FROM vendas_ajustes
    QUALIFY row_number() OVER (
        PARTITION BY venda_id ORDER BY ajustado_em DESC, ajuste_id DESC) = 1)"""

# Sales with their latest adjustment applied, excluding deleted sales.
ADJUSTED_SALES_SQL = f"""(
    SELECT s.venda_id, s.cliente_id, s.produto_id, coalesce(a.valor, s.valor) AS valor,
           coalesce(a.data_venda, s.data_venda) AS data_venda, a.ajuste_id
    FROM vendas s LEFT JOIN {LATEST_ADJUSTMENTS_SQL} a ON s.venda_id = a.venda_id
    WHERE a.operacao IS DISTINCT FROM 'D')"""

LOAD_NUMBER_SQL = """
    CASE WHEN recebido_em < '2023-05-01' THEN 1 WHEN recebido_em < '2023-09-01' THEN 2 ELSE 3 END"""
