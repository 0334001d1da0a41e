"""DuckDB SQL queries for the expected results of the branch list streaming jobs."""

from duetally.functions.values_sql import amount, day, digits, trim
from duetally.plans.agency_sql import VALID_BUILDER_TITLES
from duetally.plans.branch_lists_sql import KEYED_LINES
from duetally.plans.builder_sql import ROW_REJECTION_REASONS, TITLE_KEY

STREAM_DROP_TREAT = f"""
SELECT DISTINCT ON (row_id) row_id, filial, data_base, {TITLE_KEY} AS chave, {ROW_REJECTION_REASONS} AS motivo,
    {digits("cpfcnpj_cliente")} AS cpfcnpj_limpo, {day("vencimento")} AS vencimento,
    {amount("valor")} AS valor
FROM builder_drops
"""

STREAM_NEW_TITLES = f"""
SELECT DISTINCT ON (row_id) row_id, chave, received_at, data_base,
    {trim("cpfcnpj_cliente")} AS cpfcnpj_cliente, money AS valor
FROM ({KEYED_LINES}) l ANTI JOIN ({VALID_BUILDER_TITLES}) h USING (chave) WHERE state = 'EM ABERTO'
"""

STREAM_FIRST_ARRIVAL = f"""
SELECT chave, data_base, row_id, received_at, state AS status_titulo, money AS valor
FROM ({KEYED_LINES})
QUALIFY row_number() OVER (PARTITION BY chave, data_base ORDER BY received_at, row_id) = 1
"""

STREAM_LEDGER_UPSERT = f"""
SELECT chave, row_id, filial, data_base,
    min(data_base) OVER (PARTITION BY chave) AS first_data_base,
    state AS status_titulo, due AS vencimento, money AS valor
FROM ({KEYED_LINES})
QUALIFY row_number() OVER (
    PARTITION BY chave ORDER BY data_base DESC, received_at DESC, row_id DESC) = 1
"""

STREAM_RUN_METRICS = f"""
SELECT filial, data_base, count(*) AS rows_in, count(*) - count(DISTINCT row_id) AS repeated,
    count(DISTINCT row_id) FILTER (motivo IS NOT NULL) AS rejected,
    count(DISTINCT row_id) FILTER (motivo IS NULL) AS kept,
    count(DISTINCT row_id) FILTER (motivo LIKE '%VENCIMENTO%') AS bad_due,
    count(DISTINCT row_id) FILTER (motivo LIKE '%CPF%') AS bad_document,
    100 * kept / rows_in AS usage_pct
FROM (SELECT *, {ROW_REJECTION_REASONS} AS motivo FROM builder_drops) GROUP BY filial, data_base
"""
