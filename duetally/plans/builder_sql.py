"""DuckDB SQL reference queries for the builder jobs."""

from duetally.functions.values_sql import (
    RUN_DAY,
    is_in,
    amount,
    blank,
    day,
    digits,
    trim_upper,
    key,
    overdue,
    trim,
)
from duetally.plans.agency_sql import AGENCY_TREAT_BUILDER, VALID_BUILDER_TITLES
from duetally.plans.debtor_lists_sql import BLOCKED_DOCUMENTS, portfolio_sql
from duetally.plans.runs_sql import summary_line

TITLE_KEY = key("numero_contrato", "parcela")
HAS_COMPLETE_KEY = f"NOT {blank('numero_contrato')} AND NOT {blank('parcela')}"
ROW_REJECTION_REASONS = f"""nullif(if({blank("vencimento")}, 'VENCIMENTO_INVALIDO;', '')
    || if({blank("cpfcnpj_cliente", "NAN", "NONE")}, 'CPF/CNPJ nulo ou vazio;', ''), '')"""
VALID_KIND = (
    f"{trim_upper('tipo_parcela')} IN ('PROSOLUTO', 'ITBI', 'EVOLUCAO DE OBRA')"
)
NOT_BLOCKED = f"NOT {is_in('doc', BLOCKED_DOCUMENTS)}"
FLAGGED_PORTFOLIO = f"""if({trim_upper("is_judicial")} IN ('1', 'SIM', 'TRUE', 'JUDICIAL'),
    'judicial', 'extrajudicial')"""

_REFERENCE_DATE = f"""coalesce((SELECT {day("data_base")} FROM builder_ledger
    WHERE NOT {blank("data_base")} ORDER BY row_id LIMIT 1), {RUN_DAY})"""

VALIDATED_ROWS = f"""
SELECT *, coalesce(faults, CASE WHEN row_number() OVER (PARTITION BY chave, faults ORDER BY row_id)
    > 1 THEN 'CHAVE_DUPLICADA' END) AS motivo
FROM (
    SELECT *, {TITLE_KEY} AS chave, {ROW_REJECTION_REASONS} AS faults, {trim("cpfcnpj_cliente")} AS debtor,
        {digits("cpfcnpj_cliente")} AS doc, {day("vencimento")} AS due, {amount("valor")} AS money,
        {trim_upper("status_titulo")} AS state
    FROM builder_ledger
)
"""

CLEANED_ROWS = f"SELECT * FROM ({VALIDATED_ROWS}) WHERE motivo IS NULL"

BUILDER_TREAT = f"""
SELECT row_id, chave, motivo, debtor AS cpfcnpj_cliente, doc AS cpfcnpj_limpo, due AS vencimento,
    money AS valor,
    coalesce(nullif({digits("tel_residencial")}, ''), nullif({digits("tel_comercial")}, ''),
        {digits("tel_celular")}) AS telefone_limpo,
    {_REFERENCE_DATE} AS data_base
FROM ({VALIDATED_ROWS})
"""

_OPEN_ROWS = (
    f"SELECT * FROM ({CLEANED_ROWS}) WHERE state = 'EM ABERTO' AND {VALID_KIND}"
)
OVERDUE_ROWS = f"""
SELECT * FROM ({_OPEN_ROWS}) WHERE due IS NOT NULL
QUALIFY max({overdue("due")}) OVER (PARTITION BY debtor) >= 90
"""
ELIGIBLE_ROWS = f"SELECT * FROM ({OVERDUE_ROWS}) WHERE {NOT_BLOCKED}"

BUILDER_ELIGIBLE_TITLES = f"""
SELECT chave, debtor AS cpfcnpj_cliente, due AS vencimento, money AS valor,
    {overdue("due")} AS dias_atraso
FROM ({ELIGIBLE_ROWS})
"""

BUILDER_ADDITIONS = f"""
SELECT chave AS parcela, {portfolio_sql(1, "11")} AS carteira, debtor AS cpfcnpj_cliente,
    nome_razao_social, {trim("numero_contrato")} AS numero_contrato,
    {trim("e.parcela")} AS observacao_parcela, due AS vencimento, money AS valor, empreendimento,
    {trim_upper("tipo_parcela")} AS tipo_parcela, '99.999.991/0001-00' AS cnpj_credor
FROM ({ELIGIBLE_ROWS}) e ANTI JOIN ({VALID_BUILDER_TITLES}) h USING (chave)
"""

BUILDER_CONTACTS = f"""
WITH sources AS (
    SELECT d.cpfcnpj_cliente, t.* EXCLUDE (cpfcnpj_cliente)
    FROM (SELECT DISTINCT cpfcnpj_cliente FROM ({BUILDER_ADDITIONS})) d
    JOIN ({CLEANED_ROWS}) t ON t.doc = {digits("d.cpfcnpj_cliente")} AND t.doc <> ''
), offers AS (
    SELECT cpfcnpj_cliente, row_id, nome_razao_social, {digits("phone")} AS telefone, '' AS email
    FROM (SELECT *, unnest([tel_residencial, tel_comercial, tel_celular]) AS phone FROM sources)
    WHERE length(telefone) IN (10, 11)
    UNION ALL
    SELECT cpfcnpj_cliente, row_id, nome_razao_social, '', {trim("email")}
    FROM sources WHERE email LIKE '%@%'
)
SELECT cpfcnpj_cliente, telefone, email,
    'Base Construtora - ' || strftime({_REFERENCE_DATE}, '%d/%m/%Y') AS observacao,
    {key("nome_razao_social")} AS nome, '1' AS telefone_principal
FROM offers
QUALIFY row_number() OVER (PARTITION BY cpfcnpj_cliente, telefone, lower(email) ORDER BY row_id) = 1
"""

OPEN_AGENCY_TITLES = f"""
SELECT * FROM ({VALID_BUILDER_TITLES}) WHERE {trim_upper("status_titulo")} IN ('ABERTO', 'EM ABERTO')
"""

BUILDER_SETTLEMENTS = f"""
SELECT chave AS numero_doc, {FLAGGED_PORTFOLIO} AS carteira,
    {trim("nome_razao_social")} AS nome_cliente, debtor AS cpfcnpj_cliente,
    if({blank("cnpj_credor")}, '99.999.991/0001-00', {trim("cnpj_credor")}) AS cnpj_credor,
    money AS valor_parcela, due AS dt_vencimento, '2' AS status_acordo,
    {day("data_baixa")} AS dt_pagamento, {amount("valor_recebido")} AS valor_recebido
FROM ({CLEANED_ROWS}) t SEMI JOIN ({OPEN_AGENCY_TITLES}) h USING (chave)
WHERE state = 'BAIXADO' AND {VALID_KIND} AND {NOT_BLOCKED}
"""

BUILDER_RETURNS = f"""
SELECT chave AS parcela, {portfolio_sql(1)} AS carteira, '99.999.991/0001-00' AS cnpj_credor,
    debtor AS cpfcnpj_cliente, nome_razao_social, due AS vencimento, money AS valor,
    {trim_upper("tipo_parcela")} AS tipo_parcela, {RUN_DAY} AS data_devolucao, '98' AS status
FROM ({OPEN_AGENCY_TITLES}) h
ANTI JOIN ({ELIGIBLE_ROWS}) e USING (chave)
ANTI JOIN ({BUILDER_SETTLEMENTS}) s ON h.chave = s.numero_doc
"""

BUILDER_TWO_VERSION_RUN = f"""
SELECT parcela AS chave, 'inclusao' AS acao, carteira, cpfcnpj_cliente, valor
FROM ({BUILDER_ADDITIONS})
UNION ALL
SELECT parcela, 'devolucao', carteira, cpfcnpj_cliente, valor
FROM ({BUILDER_RETURNS})
WHERE parcela NOT IN (SELECT chave FROM ({_OPEN_ROWS}) WHERE {NOT_BLOCKED})
"""

BUILDER_FULL_RUN = f"""
SELECT *, rows_out > 0 AS ok FROM (
    {summary_line("builder_treat", BUILDER_TREAT, "valor", "motivo IS NULL")}
    UNION ALL
    {summary_line("agency_treat_builder", AGENCY_TREAT_BUILDER, "valor", "motivo IS NULL")}
    UNION ALL {summary_line("builder_additions", BUILDER_ADDITIONS, "valor")}
    UNION ALL {summary_line("builder_contacts", BUILDER_CONTACTS, "0")}
    UNION ALL {summary_line("builder_settlements", BUILDER_SETTLEMENTS, "valor_parcela")}
    UNION ALL {summary_line("builder_returns", BUILDER_RETURNS, "valor")}
)
"""
