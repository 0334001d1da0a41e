"""DuckDB SQL equivalents of the configured jobs, using their default specs."""

from duetally.functions.values_sql import (
    RUN_DAY,
    amount,
    blank,
    day,
    digits,
    trim_upper,
    keep_word_characters,
)
from duetally.plans.agency_sql import EXTRACTED_ROWS
from duetally.plans.realty_sql import IS_COLLECTABLE_KIND

_KEY = f"upper({keep_word_characters('num_venda')} || '-' || {keep_word_characters('id_parcela')})"

CONFIGURED_TREAT = f"""
SELECT {_KEY} AS chave, row_id, {trim_upper("cliente")} AS nome_razao_social,
    {trim_upper("nome_empreendimento")} AS empreendimento, {digits("cpf")} AS cpfcnpj_cliente,
    regexp_replace(if(length(phone) > 11 AND phone LIKE '55%', phone[3:], phone), '^0', '')
        AS telefone,
    {day("vencimento")} AS vencimento, coalesce({amount("valor_atualizado")}, 0) AS valor,
    coalesce({amount("valor_original")}, 0) AS valor_original
FROM (
    SELECT *, {digits("telefone")} AS phone FROM realty_ledger
    WHERE row_id NOT IN (SELECT row_id FROM realty_ledger WHERE COLUMNS(* EXCLUDE (row_id)) IS NULL)
)
QUALIFY row_number() OVER (PARTITION BY chave ORDER BY row_id) = 1
"""

CONFIGURED_RUN = rf"""
WITH creditor AS (
    SELECT {_KEY} AS chave, cpf AS debtor, vencimento AS due, valor_atualizado AS money
    FROM realty_ledger
    WHERE {IS_COLLECTABLE_KIND} AND NOT ({blank("cpf")} OR {blank("num_venda")} OR {blank("id_parcela")}
        OR {blank("vencimento")} OR {blank("valor_atualizado")})
    QUALIFY row_number() OVER (PARTITION BY chave ORDER BY row_id) = 1
), agency AS (
    SELECT {keep_word_characters("upper(parcela)", "-")} AS chave, cpfcnpj_cliente, vencimento, valor
    FROM ({EXTRACTED_ROWS}) WHERE cod_credor = 2 AND regexp_full_match(chave, '\d\d\d+-\d\d+')
    QUALIFY row_number() OVER (PARTITION BY chave ORDER BY movimentacoes_id) = 1
), actions AS (
    SELECT *, 'novo' AS acao FROM creditor ANTI JOIN agency USING (chave)
    UNION ALL SELECT *, 'baixa' FROM agency ANTI JOIN creditor USING (chave)
)
SELECT chave, acao, {digits("debtor")} AS cpfcnpj_cliente, {day("due")} AS vencimento,
    coalesce({amount("money")}, 0) AS valor, 'IMOBILIARIA' AS credor,
    strftime({RUN_DAY}, '%d/%m/%Y') AS data_carga
FROM actions
"""

_REQUIRED = ("cpf", "num_venda", "id_parcela", "vencimento", "valor_atualizado")
_BLANK_FIELDS = ", ".join(
    f"CASE WHEN {blank(column)} THEN '{column}' END" for column in _REQUIRED
)

CONFIGURED_REJECTS = rf"""
WITH judged AS (
    SELECT 'creditor' AS side, row_id AS source_id, concat_ws(',', {_BLANK_FIELDS}) AS missing,
        {_KEY} AS chave,
        CASE WHEN missing <> '' THEN 'required'
            WHEN NOT ({IS_COLLECTABLE_KIND}) THEN 'kind' END AS fault,
        cpf AS cpfcnpj_cliente, vencimento, valor_atualizado AS valor
    FROM realty_ledger
    UNION ALL
    SELECT 'agency', movimentacoes_id, '', {keep_word_characters("upper(parcela)", "-")} AS chave,
        CASE WHEN NOT regexp_full_match(chave, '\d\d\d+-\d\d+') THEN 'key_pattern' END,
        cpfcnpj_cliente, vencimento, valor
    FROM ({EXTRACTED_ROWS}) WHERE cod_credor = 2
)
SELECT side, source_id, coalesce(fault, 'duplicate') AS motivo, missing,
    if(fault IS NULL, min(source_id) OVER (PARTITION BY side, chave, fault), NULL) AS kept_id,
    chave, cpfcnpj_cliente, vencimento, valor
FROM judged QUALIFY fault IS NOT NULL OR kept_id < source_id
"""
