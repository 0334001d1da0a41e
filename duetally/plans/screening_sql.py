"""DuckDB SQL equivalents of the screening jobs."""

from duetally.functions.values_sql import (
    RUN_DAY,
    is_in,
    amount,
    blank,
    day,
    digits,
    trim_upper,
    overdue,
    trim,
)
from duetally.plans import realty_sql
from duetally.plans.builder_sql import (
    NOT_BLOCKED,
    OVERDUE_ROWS,
    CLEANED_ROWS,
    VALID_KIND,
)
from duetally.plans.debtor_lists_sql import BLOCKED_DOCUMENTS

REQUIRED_FIELD_CHECK = f"""
SELECT row_id, concat_ws(',', if({blank("cpfcnpj_cliente")}, 'cpfcnpj_cliente', NULL),
    if({blank("numero_contrato")}, 'numero_contrato', NULL),
    if({blank("parcela")}, 'parcela', NULL)) AS missing, missing = '' AS valid
FROM builder_ledger
"""

DUE_DATE_RULES = f"""
SELECT row_id, due AS vencimento,
    coalesce(due BETWEEN DATE '2022-01-01' AND DATE '2025-10-25', false) AS in_window,
    coalesce({RUN_DAY} - due >= 90, true) AS old_enough,
    coalesce(year(due) BETWEEN 1900 AND 2100, false) AS plausible,
    in_window AND old_enough AND plausible AS kept
FROM (SELECT row_id, {day("vencimento")} AS due FROM builder_ledger)
"""

KEY_PATTERN_RULES = r"""
SELECT movimentacoes_id, regexp_matches(stored, '^\d{3,}-\d{2,}') AS at_start,
    regexp_full_match(stored, '\d{3,}-\d{2,}') AS whole,
    regexp_matches(stored, '\d{3,}-\d{2,}') AS anywhere
FROM (SELECT *, coalesce(parcela, '') AS stored FROM agency_titles)
"""

CAMPAIGN_STATUS_KIND_RULES = f"""
SELECT movimentacoes_id, CASE
    WHEN NOT regexp_matches(c, 'COB|RECUPERA|IMOBILIARIA') OR c LIKE '%DE OBRA%' THEN 'campaign'
    WHEN strip_accents(s) IN ('EM NEGOCIACAO', 'CANCELADO') THEN 'status_excluded'
    WHEN s NOT IN ('ABERTO', 'EM ABERTO') THEN 'status'
    WHEN k IN ('PERMUTA', 'FINANCIAMENTO FIXO') THEN 'kind_exact'
    WHEN k LIKE 'TAXA%' THEN 'kind_prefix'
    WHEN NOT regexp_matches(k, 'SOLUTO|ITBI|OBRA|MENSAL') THEN 'kind_contains' END AS failed_rule
FROM (
    SELECT movimentacoes_id, coalesce({trim_upper("campanha")}, '') AS c,
        coalesce({trim_upper("status_titulo")}, '') AS s, coalesce({trim_upper("tipo_parcela")}, '') AS k
    FROM agency_titles
)
"""

LINE_BREAK_RULES = r"""
SELECT row_id, broken <> '' AS has_linebreak, broken AS broken_columns,
    regexp_replace(devedor, '[\r\n]+', ' ', 'g') AS devedor,
    regexp_replace(endereco, '[\r\n]+', ' ', 'g') AS endereco,
    regexp_replace(credor, '[\r\n]+', ' ', 'g') AS credor
FROM (
    SELECT *, coalesce(array_to_string(
        [c FOR c IN json_keys(to_json(n)) IF regexp_matches(to_json(n)->>c, '[\r\n]')], ','), '')
        AS broken
    FROM notary_ledger n
)
"""

_BLOCKED_TEXTS = f"SELECT nullif({trim_upper('documento')}, '') FROM blocked_docs"

LISTED_DOCUMENT_RULES = f"""
SELECT *, NOT listed_text AS kept_by_exclude, listed_text AS kept_by_include
FROM (
    SELECT row_id, {is_in(trim_upper("cpfcnpj_cliente"), _BLOCKED_TEXTS)} AS listed_text,
        {is_in(digits("cpfcnpj_cliente"), BLOCKED_DOCUMENTS)} AS listed_digits
    FROM builder_ledger
)
"""

AGENCY_DEBTORS = f"SELECT nullif({digits('cpfcnpj_cliente')}, '') FROM agency_titles"

RANGE_LOOKUP_PHONE_RULES = f"""
SELECT * FROM (
    SELECT row_id, {realty_sql.TITLE_KEY} AS chave, concat_ws(';',
        if(count(*) OVER (PARTITION BY chave) > 1, 'duplicate', NULL),
        if({amount("valor_original")} BETWEEN 0.01 AND 50000, NULL, 'range'),
        if({is_in(digits("cpf"), AGENCY_DEBTORS)}, NULL, 'lookup'),
        if({blank("telefone")} OR length({digits("telefone")}) IN (10, 11), NULL, 'phone')
    ) AS reasons
    FROM realty_ledger
) WHERE reasons <> ''
"""

OVERDUE_DEBTORS = f"""
SELECT debtor AS cpfcnpj_cliente, count(*) AS titles, count(*) - count(due) AS undated_titles,
    max({overdue("due")}) AS max_days, if(max_days >= 90, count(due), 0) AS kept_titles,
    kept_titles = 0 OR undated_titles > 0 AS reported_removed
FROM (SELECT {trim("cpfcnpj_cliente")} AS debtor, {day("vencimento")} AS due FROM builder_ledger)
WHERE debtor <> '' GROUP BY debtor
"""

FILTER_FUNNEL = f"""
WITH titles AS (
    SELECT state, {VALID_KIND} AS kind_ok, {NOT_BLOCKED} AS unblocked,
        chave IN (SELECT chave FROM ({OVERDUE_ROWS})) AS late
    FROM ({CLEANED_ROWS})
), steps AS (
    SELECT *, unnest(range(5)) AS step_no,
        unnest(['start', 'status', 'kind', 'overdue', 'blocked']) AS step
    FROM (VALUES ('inclusion', 'EM ABERTO'), ('settlement', 'BAIXADO')) chains(chain, wanted)
), counted AS (
    SELECT chain, step_no, step, (
        SELECT count(*) FROM titles
        WHERE (step_no < 1 OR state = wanted) AND (step_no < 2 OR kind_ok)
          AND (step_no < 3 OR late OR chain = 'settlement') AND (step_no < 4 OR unblocked)
    ) AS remaining
    FROM steps
)
SELECT *, coalesce(lag(remaining) OVER (PARTITION BY chain ORDER BY step_no) - remaining, 0)
    AS removed
FROM counted
"""
