"""DuckDB reference queries for the expected output of the agency-side jobs."""

from duetally.functions.values_sql import amount, blank, day, digits, key, trim

EXTRACTED_ROWS = """
SELECT * FROM agency_titles
WHERE cod_status IN (0, 1) AND origem IN ('C', 'I')
  AND (cod_credor IN (1, 2) OR cod_credor = 3 AND cod_campanha IN (60, 80, 96))
QUALIFY cod_credor <> 2 OR row_number() OVER (
    PARTITION BY cod_credor, campanha, credor, cnpj_credor, cpfcnpj_cliente, nome_razao_social,
        numero_contrato, empreendimento, data_cadastro, parcela, vencimento, valor,
        status_titulo, tipo_parcela
    ORDER BY movimentacoes_id) = 1
"""

AGENCY_EXTRACT = f"""
SELECT movimentacoes_id, cod_credor, campanha, cpfcnpj_cliente, numero_contrato, parcela,
    vencimento, valor, status_titulo, tipo_parcela
FROM ({EXTRACTED_ROWS})
"""

_PARSED_ROWS = f"""
SELECT *, {key("parcela")} AS chave, {trim("cpfcnpj_cliente")} AS debtor,
    {digits("cpfcnpj_cliente")} AS doc, {day("vencimento")} AS due, {amount("valor")} AS money
FROM ({EXTRACTED_ROWS})
"""

BUILDER_TITLES = f"""
SELECT *, CASE
    WHEN chave = '' THEN 'CHAVE_VAZIA;'
    WHEN NOT regexp_full_match(chave, '[A-Za-z0-9]+(-[A-Za-z0-9]+)+') THEN 'CHAVE_FORMATO_INVALIDO;'
    WHEN count(*) OVER (PARTITION BY chave) > 1 THEN 'PARCELA_DUPLICADA' END AS motivo
FROM ({_PARSED_ROWS}) WHERE cod_credor = 1
"""

REALTY_TITLES = f"""
SELECT *, regexp_full_match(chave, '[0-9]{{3,}}-[0-9]{{2,}}')
    AND count(*) OVER (PARTITION BY chave) = 1
    AND NOT ({blank("numero_contrato")} OR {blank("vencimento")} OR {blank("valor")}
        OR {blank("cpfcnpj_cliente")}) AS valido
FROM ({_PARSED_ROWS}) WHERE cod_credor = 2
"""

NOTARY_TITLES = rf"""
SELECT *, nullif(concat_ws('; ',
    CASE WHEN {blank("chave", "NAN", "NONE", "NULL")} THEN 'PARCELA vazia' END,
    CASE WHEN chave LIKE '%,%' THEN 'PARCELA contem virgula' END,
    CASE WHEN regexp_matches(chave, '^\d\d/\d\d/\d\d\d\d') THEN 'PARCELA parece data' END,
    CASE WHEN chave LIKE '%-%' THEN 'PARCELA contem hifen' END,
    CASE WHEN regexp_full_match(chave, '\d') THEN 'PARCELA muito curta' END,
    CASE WHEN {blank("vencimento", "NAN", "NONE", "NULL", "NAT")} THEN 'VENCIMENTO vazio'
        WHEN due IS NULL OR regexp_matches({trim("vencimento")}, '[ T]')
            THEN 'VENCIMENTO formato invalido'
        WHEN year(due) < 1900 THEN 'VENCIMENTO ano inconsistente' END), '') AS motivo
FROM ({_PARSED_ROWS}) WHERE cod_credor = 3
"""

VALID_BUILDER_TITLES = f"SELECT * FROM ({BUILDER_TITLES}) WHERE motivo IS NULL"
VALID_REALTY_TITLES = f"SELECT * FROM ({REALTY_TITLES}) WHERE valido"
VALID_NOTARY_TITLES = f"SELECT * FROM ({NOTARY_TITLES}) WHERE motivo IS NULL"

AGENCY_TREAT_BUILDER = f"""
SELECT movimentacoes_id, chave, motivo, debtor AS cpfcnpj_cliente, due AS vencimento,
    money AS valor
FROM ({BUILDER_TITLES})
"""

AGENCY_TREAT_REALTY = f"""
SELECT movimentacoes_id, chave, valido, debtor AS cpf_cnpj, due AS data_vencimento, money AS valor
FROM ({REALTY_TITLES})
"""

AGENCY_TREAT_NOTARY = f"""
SELECT movimentacoes_id, chave, motivo, debtor AS cpfcnpj_cliente,
    CASE WHEN motivo IS NULL THEN due END AS vencimento, money AS valor
FROM ({NOTARY_TITLES})
"""

OPEN_AGREEMENTS_EXTRACT = f"""
SELECT DISTINCT parcela, cpfcnpj_cliente, {digits("cpfcnpj_cliente")} AS documento,
    numero_contrato, {day("vencimento")} AS vencimento, {amount("valor")} AS valor
FROM agency_titles WHERE cod_credor = 2 AND cod_status = 0 AND parcela ILIKE 'AC%'
"""
