"""DuckDB SQL equivalents of the debtor list jobs."""

from duetally.functions.values_sql import is_in, amount, blank, digits, trim_upper, trim

LITIGATION_LIST = f"""
WITH creditors(cod_credor, name) AS (VALUES (1, 'CONSTRUTORA'), (2, 'IMOBILIARIA')),
mentions AS (
    SELECT cod_credor, 'COURT' AS origem, cpf_cnpj
    FROM court_cases JOIN creditors ON {trim_upper("grupo_empresarial")} = name
    WHERE NOT {blank("numero_cnj", "NONE")}
    UNION ALL
    SELECT unnest([1, 2]), 'AGENCY', cpfcnpj_cliente FROM agency_titles WHERE cod_campanha = 4
)
SELECT * FROM (SELECT cod_credor, {digits("cpf_cnpj")} AS documento, origem, cpf_cnpj FROM mentions)
WHERE documento <> ''
QUALIFY row_number() OVER (PARTITION BY cod_credor, documento ORDER BY origem DESC, cpf_cnpj) = 1
"""

BLOCKED_DOCUMENTS = f"SELECT nullif({digits('documento')}, '') FROM blocked_docs"

BLOCKLIST_UNION = f"""
WITH entries(source, entry) AS (
    SELECT 'inline', unnest(['999.999.901-00', '99999999000900'])
    UNION ALL SELECT 'sheets', documento FROM blocked_docs
    UNION ALL SELECT 'query', cpfcnpj_cliente FROM agency_titles WHERE cod_status = 3
)
SELECT {digits("entry")} AS documento, bool_or(source = 'inline') AS in_inline,
    bool_or(source = 'sheets') AS in_sheets, bool_or(source = 'query') AS in_query
FROM entries WHERE documento <> '' GROUP BY 1
"""

BLOCKED_OPEN_TITLES = f"""
SELECT movimentacoes_id, cod_credor, {trim("parcela")} AS chave,
    {digits("cpfcnpj_cliente")} AS documento, {amount("valor")} AS valor
FROM agency_titles
WHERE cod_status = 0 AND documento IN (SELECT b.documento FROM ({BLOCKLIST_UNION}) b)
"""


def portfolio_sql(creditor_code: int, lengths: str | None = "11, 14") -> str:
    """Build SQL mapping a digits-only `doc` column to a portfolio via a creditor's litigation list."""
    litigation_query = (
        f"SELECT documento FROM ({LITIGATION_LIST}) WHERE cod_credor = {creditor_code}"
    )
    length_check = f"length(doc) IN ({lengths})" if lengths else "true"
    return f"if({length_check} AND {is_in('doc', litigation_query)}, 'judicial', 'extrajudicial')"
