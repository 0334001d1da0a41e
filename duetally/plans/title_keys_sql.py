"""Expected results of the title key jobs, in DuckDB SQL."""

from duetally.functions.values_sql import (
    amount,
    blank,
    day,
    key,
    overdue,
    trim,
    keep_word_characters,
)
from duetally.plans import realty_sql
from duetally.plans.builder_sql import VALIDATED_ROWS, TITLE_KEY, CLEANED_ROWS

NORMALISED_KEYS = f"""
WITH held(k) AS (SELECT parcela FROM agency_titles WHERE cod_credor = 1 AND NOT {blank("parcela")})
SELECT *, chave IN (SELECT {trim("k")} FROM held) AS exact_match,
    chave_normal IN (SELECT upper({keep_word_characters("k", "-")}) FROM held) AS normal_match
FROM (
    SELECT row_id, {TITLE_KEY} AS chave,
        upper({keep_word_characters("numero_contrato")} || '-' || {keep_word_characters("parcela")}) AS chave_normal
    FROM builder_ledger
)
"""

FALLBACK_KEYS = f"""
SELECT 'builder_ledger' AS source, {key("numero_contrato")} || '||' || {key("parcela")} AS chave,
    count(*) AS row_count
FROM builder_ledger GROUP BY ALL
UNION ALL
SELECT 'agency_titles', {key("parcela")}, count(*) FROM agency_titles GROUP BY ALL
"""

DUPLICATE_KEY_REPORT = f"""
SELECT row_id, chave, count(*) OVER (PARTITION BY chave) AS dup_count,
    row_number() OVER (PARTITION BY chave ORDER BY row_id) AS copy_no, debtor AS cpfcnpj_cliente,
    money AS valor, status_titulo
FROM ({VALIDATED_ROWS}) WHERE faults IS NULL QUALIFY dup_count > 1
"""

DEDUPE_LATEST_SETTLEMENT = f"""
SELECT cod_credor, {trim("parcela")} AS chave, movimentacoes_id, status_titulo,
    settled_on AS dt_baixa, {amount("recebido")} AS recebido,
    count(*) OVER (PARTITION BY cod_credor, chave) AS copies
FROM (SELECT *, {day("dt_baixa")} AS settled_on FROM agency_titles)
WHERE cod_credor IS NOT NULL AND chave <> ''
QUALIFY row_number() OVER (
    PARTITION BY cod_credor, chave ORDER BY settled_on DESC NULLS LAST, movimentacoes_id) = 1
"""

DEDUPE_MOST_OVERDUE = f"""
SELECT {TITLE_KEY} AS chave, row_id, {overdue(day("vencimento"))} AS dias_atraso,
    {amount("valor")} AS valor, count(*) OVER (PARTITION BY chave) - 1 AS removed
FROM builder_ledger
QUALIFY row_number() OVER (PARTITION BY chave ORDER BY dias_atraso DESC NULLS LAST, row_id) = 1
"""

SETTLED_STATUS_LOOKUP = f"""
SELECT chave, movimentacoes_id, coalesce(a.status_titulo, '') AS status_agencia
FROM (SELECT chave FROM ({CLEANED_ROWS}) WHERE state = 'BAIXADO') paid
LEFT JOIN agency_titles a ON a.cod_credor = 1 AND {trim("a.parcela")} = chave
QUALIFY row_number() OVER (PARTITION BY chave ORDER BY movimentacoes_id) = 1
"""

_RAW_KEYS = f"""
    SELECT 1, {TITLE_KEY}, true FROM builder_ledger
    UNION ALL SELECT 2, {realty_sql.TITLE_KEY}, true FROM realty_ledger
    UNION ALL SELECT 3, {key("protocolo")}, true FROM notary_ledger
    UNION ALL SELECT cod_credor, {key("parcela")}, false FROM agency_titles
"""

LEDGER_INTEGRITY = f"""
WITH entries(cod_credor, k, at_creditor) AS ({_RAW_KEYS}), tallies AS (
    SELECT *, count(*) AS n FROM entries GROUP BY ALL
    UNION ALL SELECT code, '', unnest([true, false]), 0 FROM range(1, 4) codes(code)
)
SELECT cod_credor, if(at_creditor, 'creditor', 'agency') AS side, sum(n)::BIGINT AS row_count,
    sum(n - copies)::BIGINT AS unkeyed_rows, count(*) FILTER (copies > 1) AS repeated_keys,
    sum(greatest(copies - 1, 0))::BIGINT AS surplus_rows, max(copies) AS most_copies,
    unkeyed_rows = 0 AND most_copies = 1 AS sound
FROM (SELECT *, if(k IN ('', '-'), 0, n) AS copies FROM tallies)
WHERE cod_credor IN (1, 2, 3) GROUP BY cod_credor, side
"""

KEY_OVERLAP = f"""
WITH entries(cod_credor, k, at_creditor) AS (
    {_RAW_KEYS} UNION ALL SELECT unnest([1, 2, 3]), '', NULL
)
SELECT cod_credor, count(*) FILTER (at_creditor) AS creditor_rows,
    count(*) FILTER (NOT at_creditor) AS agency_rows,
    count(DISTINCT usable) FILTER (at_creditor) AS creditor_keys,
    count(DISTINCT usable) FILTER (NOT at_creditor) AS agency_keys,
    creditor_keys + agency_keys - count(DISTINCT usable) AS both_keys,
    creditor_keys - both_keys AS only_creditor, agency_keys - both_keys AS only_agency
FROM (SELECT *, nullif(nullif(k, ''), '-') AS usable FROM entries)
WHERE cod_credor IN (1, 2, 3) GROUP BY cod_credor
"""

KEY_DIFFERENCES = f"""
WITH a AS (SELECT lower({trim("protocolo")}) AS k FROM notary_ledger WHERE k <> ''),
b AS (SELECT lower({trim("parcela")}) AS k FROM agency_titles WHERE cod_credor = 3 AND k <> '')
SELECT k AS valor, 'apenas_base_a' AS origem FROM (FROM a EXCEPT FROM b)
UNION ALL
SELECT k, 'apenas_base_b' FROM (FROM b EXCEPT FROM a)
"""
