"""DuckDB reference queries for the notary's reconciliation jobs."""

from duetally.functions.values_sql import (
    WHITESPACE_PATTERN,
    amount,
    blank,
    day,
    digits,
    trim_upper,
    key,
    overdue,
    trim,
    keep_word_characters,
)
from duetally.plans.agency_sql import (
    AGENCY_TREAT_NOTARY,
    VALID_NOTARY_TITLES,
    NOTARY_TITLES,
)
from duetally.plans.runs_sql import summary_line

_IS_OPEN = f"{trim_upper('status_titulo')} IN ('ABERTO', 'EM ABERTO', 'A', '0')"


def _parse_fee_sql(column: str) -> str:
    without_currency = f"replace({column}, 'R$', '')"
    text = f"replace({trim(without_currency)}, ' ', '')"
    number = f"""CASE
        WHEN {text} LIKE '%,%,%' THEN replace(replace({text}, ',', ''), '.', '')
        WHEN {text} LIKE '%,%'
            THEN replace(split_part({text}, ',', 1), '.', '')
                || '.' || split_part({text}, ',', 2)[:2]
        WHEN {text} LIKE '%.%.%' OR {text} LIKE '%.___%' THEN replace({text}, '.', '')
        ELSE {text} END"""
    return rf"coalesce(TRY_CAST(regexp_extract({number}, '^-?\d+\.?\d*$') AS DECIMAL(18, 2)), 0)"


NOTARY_COSTS_EXTRACT = f"""
SELECT {keep_word_characters("protocolo")} AS protocolo, {_parse_fee_sql("vr_pago_custas")} AS custas,
    {_parse_fee_sql("vr_pago_cancelamento")} AS cancelamento, custas + cancelamento AS valor_total_pago
FROM notary_costs
"""

_LINE_BREAK_CHECKS = ", ".join(
    rf"if(regexp_matches({column}, '[\r\n]'), 'Quebra de linha na coluna ''{column}''', NULL)"
    for column in "vrtitulo devedor endereco cidade cep intimado custas credor".split()
)

_VALIDATED_ROWS = f"""
SELECT *, CASE WHEN motivo IS NULL THEN
    if(min(aging) OVER (PARTITION BY chave) <= 1800, 'Campanha 58', 'Campanha 94') END AS campanha
FROM (
    SELECT *, {key("protocolo")} AS chave, {day("dtanuencia")} AS due, {amount("custas")} AS money,
        {digits("cpfcnpj")} AS doc,
        CASE WHEN length(doc) = 11
                THEN printf('%s.%s.%s-%s', doc[1:3], doc[4:6], doc[7:9], doc[10:])
            WHEN length(doc) = 14
                THEN printf('%s.%s.%s/%s-%s', doc[1:2], doc[3:5], doc[6:8], doc[9:12], doc[13:])
            WHEN {blank("cpfcnpj", "NAN")} THEN ''
            ELSE regexp_replace(cpfcnpj, '{WHITESPACE_PATTERN}', '', 'g') END AS masked,
        nullif(concat_ws('; ',
            CASE WHEN {blank("dtanuencia", "NAN", "NAT", "NONE")} THEN 'DtAnuencia vazia/nula'
                WHEN due IS NULL THEN 'DtAnuencia com formato invalido'
                WHEN year(due) < 1900 THEN 'DtAnuencia anterior a 1900' END,
            {_LINE_BREAK_CHECKS}), '') AS motivo,
        CASE WHEN motivo IS NULL THEN {overdue("due")} END AS aging
    FROM notary_ledger
)
"""

TREATED_ROWS = f"SELECT * FROM ({_VALIDATED_ROWS}) WHERE motivo IS NULL"

NOTARY_TREAT = f"""
SELECT row_id, chave, motivo, masked AS cpfcnpj, due AS dtanuencia, money AS custas, aging, campanha
FROM ({_VALIDATED_ROWS})
"""

_PENDING_ROWS = f"""
SELECT *, row_number() OVER by_priority AS place, first_value(masked) OVER by_priority AS principal
FROM ({TREATED_ROWS}) t ANTI JOIN ({VALID_NOTARY_TITLES}) h USING (chave)
WINDOW by_priority AS (PARTITION BY chave
    ORDER BY CASE length(masked) WHEN 18 THEN 1 WHEN 14 THEN 2 ELSE 3 END, due DESC, row_id)
"""

NOTARY_ADDITIONS = f"""
WITH reopened AS (
    SELECT doc FROM ({NOTARY_TITLES})
    WHERE campanha LIKE '%78%' AND {_IS_OPEN} AND length(doc) IN (11, 14)
)
SELECT chave AS parcela, if(doc IN (FROM reopened), 'Campanha 78', campanha) AS campanha,
    masked AS cpfcnpj_cliente, devedor AS nome_razao_social, money AS valor, '' AS id_negociador,
    '99.999.993/0001-00' AS cnpj_credor, due AS vencimento, credor AS observacao_contrato,
    chave AS numero_contrato
FROM ({_PENDING_ROWS}) WHERE place = 1
"""

NOTARY_CODEBTORS = f"""
SELECT row_id, chave, masked AS cpfcnpj, devedor, due AS dtanuencia, money AS custas,
    principal AS documento_referencia,
    CASE length(masked) WHEN 18 THEN 'CNPJ_DUPLICADO' WHEN 14 THEN 'CPF_ADICIONAL'
        ELSE 'DOCUMENTO_ADICIONAL' END AS tipo_enriquecimento
FROM ({_PENDING_ROWS}) WHERE place > 1
"""

NOTARY_SETTLEMENTS = f"""
WITH treated AS ({TREATED_ROWS})
SELECT movimentacoes_id, chave AS numero_doc,
    if(c.protocolo IS NULL, 'Sem match na base custas', NULL) AS motivo,
    {trim("nome_razao_social")} AS nome_cliente, debtor AS cpfcnpj_cliente,
    {trim("cnpj_credor")} AS cnpj_credor, money AS valor_parcela, due AS dt_vencimento,
    '2' AS status_acordo,
    (SELECT {day("dataextracao")} FROM treated ORDER BY row_id LIMIT 1) AS dt_pagamento,
    valor_total_pago AS valor_recebido
FROM ({VALID_NOTARY_TITLES}) h LEFT JOIN ({NOTARY_COSTS_EXTRACT}) c ON c.protocolo = h.chave
WHERE {_IS_OPEN} AND chave NOT IN (SELECT chave FROM treated)
"""

NOTARY_FULL_RUN = f"""
{summary_line("notary_costs_extract", NOTARY_COSTS_EXTRACT, "valor_total_pago")}
UNION ALL {summary_line("agency_treat_notary", AGENCY_TREAT_NOTARY, "valor", "motivo IS NULL")}
UNION ALL {summary_line("notary_treat", NOTARY_TREAT, "custas", "motivo IS NULL")}
UNION ALL {summary_line("notary_additions", NOTARY_ADDITIONS, "valor")}
UNION ALL {summary_line("notary_codebtors", NOTARY_CODEBTORS, "custas")}
UNION ALL
{summary_line("notary_settlements", NOTARY_SETTLEMENTS, "valor_recebido", "motivo IS NULL")}
"""
