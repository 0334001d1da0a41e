"""DuckDB SQL equivalents of the realty's jobs."""

from duetally.functions.values_sql import (
    RUN_DAY,
    amount,
    blank,
    day,
    digits,
    trim_upper,
    key,
    trim,
)
from duetally.plans.agency_sql import (
    AGENCY_TREAT_REALTY,
    VALID_REALTY_TITLES,
    OPEN_AGREEMENTS_EXTRACT,
)
from duetally.plans.debtor_lists_sql import portfolio_sql
from duetally.plans.runs_sql import summary_line

TITLE_KEY = key("num_venda", "id_parcela")
IS_COLLECTABLE_KIND = (
    f"coalesce({trim_upper('tipo_pagto')}, '') NOT IN ('PERMUTA', 'FINANCIAMENTO FIXO')"
)
OPEN_STATUSES_SQL = "('ABERTO', 'EM ABERTO', 'VENCIDO', 'A VENCER')"
_NUMBER_PATTERN = r"'^-?\d+(\.\d+)?$'"

ANSWERED_PAGES = """
WITH answers AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS parsed
    FROM realty_pages WHERE http_status = 200 AND page_no >= 1
    QUALIFY row_number() OVER (PARTITION BY pull_id, page_no ORDER BY response_id) = 1
)
SELECT *, CASE json_type(parsed, '$.data.items')
    WHEN 'ARRAY' THEN json_extract(parsed, '$.data.items[*]')
    WHEN 'OBJECT' THEN [json_extract(parsed, '$.data.items')] ELSE [] END AS items
FROM answers
"""

REALTY_API_EXTRACT = f"""
WITH pages AS ({ANSWERED_PAGES}), counted AS (
    SELECT *, min(page_no) FILTER (len(items) < page_size) OVER (PARTITION BY pull_id) AS last_page
    FROM pages QUALIFY page_no <= last_page
), complete AS (
    SELECT * FROM counted QUALIFY count(parsed) OVER (PARTITION BY pull_id) = last_page
), fields AS (
    SELECT pull_id, page_no, item_no, item->>'NUM_VENDA' AS num_venda,
        item->>'ID_PARCELA' AS id_parcela, item->>'CLIENTE' AS cliente, item->>'CPF' AS cpf,
        item->>'TIPO_PAGTO' AS tipo_pagto, {day("(item->>'VENCIMENTO')")} AS vencimento,
        {amount("(item->>'VALOR_ORIGINAL')")} AS valor_original
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no FROM complete)
)
SELECT * FROM fields WHERE vencimento BETWEEN DATE '2022-01-01' AND {RUN_DAY} - 6
"""

FEE_EARNING_PAYMENTS = f"""
SELECT {TITLE_KEY} AS chave, {day("data_recebimento")} AS data_recebimento,
    TRY_CAST(regexp_extract({trim("valor_recebido")}, {_NUMBER_PATTERN}) AS DECIMAL(18, 2))
        AS valor_recebido,
    TRY_CAST({trim("honorario_baixado")} AS DECIMAL(18, 2)) AS honorario_baixado
FROM feed WHERE TRY_CAST(regexp_extract({trim("feed.honorario_baixado")}, {_NUMBER_PATTERN}) AS DOUBLE) <> 0
"""

REALTY_PAYMENTS_EXTRACT = (
    f"WITH feed AS (SELECT * FROM realty_payments) {FEE_EARNING_PAYMENTS}"
)

_VALIDATED_ROWS = f"""
SELECT *, {TITLE_KEY} AS chave, {digits("cpf")} AS doc, {day("vencimento")} AS due,
    {amount("valor_original")} AS money,
    count(*) OVER (PARTITION BY {TITLE_KEY}) = 1
        AND NOT ({blank("num_venda")} OR {blank("id_parcela")} OR {blank("cpf")}) AS valido
FROM realty_ledger
"""

TREATED_ROWS = f"SELECT * FROM ({_VALIDATED_ROWS}) WHERE valido"

REALTY_TREAT = f"""
SELECT row_id, chave, valido, {trim("num_venda")} AS contrato, {trim("id_parcela")} AS parcela,
    {trim("j.parcela")} AS n_parcela, {trim("cpf")} AS cpf_cnpj,
    {trim("cliente")} AS nome_razao_social, due AS data_vencimento, money AS valor_parcela
FROM ({_VALIDATED_ROWS}) j
"""

_ADDED_ROWS = f"""
SELECT * FROM ({TREATED_ROWS}) t ANTI JOIN ({VALID_REALTY_TITLES}) h USING (chave)
WHERE {IS_COLLECTABLE_KIND}
"""

REALTY_ADDITIONS = f"""
SELECT chave AS parcela, {portfolio_sql(2, None)} AS carteira, {trim("cpf")} AS cpfcnpj_cliente,
    {trim("cliente")} AS nome_razao_social, {trim("num_venda")} AS numero_contrato,
    {trim("id_parcela")} AS observacao_parcela, due AS vencimento, money AS valor,
    {trim("nome_empreendimento")} AS empreendimento,
    {trim("cnpj_empreendimento")} AS cnpj_empreendimento, {trim_upper("tipo_pagto")} AS tipo_parcela,
    '99.999.992/0001-00' AS cnpj_credor
FROM ({_ADDED_ROWS})
"""

REALTY_SETTLEMENTS = f"""
SELECT chave AS numero_doc,
    if(data_recebimento IS NULL OR valor_recebido IS NULL, 'sem_recebimento', 'com_recebimento')
        AS grupo,
    cnpj_credor, cpfcnpj_cliente, nome_razao_social AS nome_cliente, due AS dt_vencimento,
    money AS valor_parcela, '2' AS status_acordo, data_recebimento AS dt_pagamento, valor_recebido
FROM ({VALID_REALTY_TITLES}) h LEFT JOIN ({REALTY_PAYMENTS_EXTRACT}) p USING (chave)
WHERE {trim_upper("status_titulo")} = 'ABERTO'
  AND {trim_upper("campanha")} IN ('000041 - IMOBILIARIA', '000041-IMOBILIARIA', 'IMOBILIARIA 41')
  AND chave NOT IN (SELECT chave FROM ({TREATED_ROWS}))
  AND doc NOT IN (SELECT documento FROM ({OPEN_AGREEMENTS_EXTRACT}) WHERE documento <> '')
"""

REALTY_RETURNS = f"""
SELECT chave AS parcela, {portfolio_sql(2)} AS carteira, '99.999.992/0001-00' AS cnpj_credor,
    cpfcnpj_cliente, nome_razao_social, due AS vencimento, money AS valor,
    {trim_upper("tipo_parcela")} AS tipo_parcela, {RUN_DAY} AS data_devolucao, '98' AS status
FROM ({VALID_REALTY_TITLES})
WHERE {trim_upper("status_titulo")} IN {OPEN_STATUSES_SQL} AND upper(strip_accents(campanha)) LIKE '%IMOBILIARIA%'
  AND chave NOT IN (SELECT chave FROM ({TREATED_ROWS}) WHERE {trim_upper("dsc_sit_venda")} IN {OPEN_STATUSES_SQL})
  AND chave NOT IN (SELECT chave FROM ({REALTY_PAYMENTS_EXTRACT}))
"""

REALTY_CONTACTS = f"""
WITH added AS ({_ADDED_ROWS}), offers AS (
    SELECT cpf, cliente, row_id, {digits("telefone")} AS phone, '' AS address
    FROM added WHERE phone <> ''
    UNION ALL
    SELECT cpf, cliente, row_id, '', {trim("email")} FROM added WHERE email LIKE '%@%'
)
SELECT {trim("cpf")} AS cpfcnpj_cliente, phone AS telefone, address AS email,
    'Base Imobiliaria - ' || strftime({RUN_DAY}, '%d/%m/%Y') AS observacao,
    {key("cliente")} AS nome, '1' AS telefone_principal
FROM offers
QUALIFY row_number() OVER (PARTITION BY cpfcnpj_cliente, phone, lower(address) ORDER BY row_id) = 1
"""

REALTY_FULL_RUN = f"""
{summary_line("realty_payments_extract", REALTY_PAYMENTS_EXTRACT, "valor_recebido")}
UNION ALL {summary_line("open_agreements_extract", OPEN_AGREEMENTS_EXTRACT, "valor")}
UNION ALL {summary_line("realty_treat", REALTY_TREAT, "valor_parcela", "valido")}
UNION ALL {summary_line("agency_treat_realty", AGENCY_TREAT_REALTY, "valor", "valido")}
UNION ALL {summary_line("realty_additions", REALTY_ADDITIONS, "valor")}
UNION ALL {summary_line("realty_settlements", REALTY_SETTLEMENTS, "valor_parcela")}
UNION ALL {summary_line("realty_returns", REALTY_RETURNS, "valor")}
UNION ALL {summary_line("realty_contacts", REALTY_CONTACTS, "0")}
"""

REALTY_BUCKETED_RUN = f"""
SELECT 'inclusao' AS acao, parcela AS chave, carteira AS segmento, cpfcnpj_cliente, valor
FROM ({REALTY_ADDITIONS})
UNION ALL SELECT 'baixa', numero_doc, grupo, cpfcnpj_cliente, valor_parcela
FROM ({REALTY_SETTLEMENTS})
UNION ALL SELECT 'devolucao', parcela, carteira, cpfcnpj_cliente, valor FROM ({REALTY_RETURNS})
"""
