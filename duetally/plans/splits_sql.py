"""DuckDB reference queries for the ledger split jobs."""

from duetally.functions.values_sql import trim_upper
from duetally.plans.agency_sql import VALID_BUILDER_TITLES
from duetally.plans.builder_sql import FLAGGED_PORTFOLIO, CLEANED_ROWS
from duetally.plans.debtor_lists_sql import portfolio_sql

SPLIT_BY_CAMPAIGN = """
SELECT movimentacoes_id, CASE WHEN upper(campanha) LIKE '%COB%' THEN 'cobranca'
    WHEN upper(campanha) LIKE '%REC%' THEN 'recuperacao' ELSE 'outros' END AS segment
FROM agency_titles
"""


def _region_case_sql(start_anchor: str, end_anchor: str) -> str:
    return f"""CASE WHEN regexp_matches(city, '{start_anchor}(PORTO ZEFIRA|PZ){end_anchor}') THEN 'capital'
        WHEN regexp_matches(city, '{start_anchor}(VILA QUIREMA|VILA){end_anchor}') THEN 'vilas'
        WHEN regexp_matches(city, '{start_anchor}(SAO DOVALDO|SERRA|DO SUL){end_anchor}') THEN 'interior'
        ELSE 'outras_cidades' END"""


SPLIT_BY_CITY = f"""
SELECT row_id, {_region_case_sql("^", "$")} AS by_exact, {_region_case_sql("", "")} AS by_contains,
    {_region_case_sql("^", "")} AS by_prefix, {_region_case_sql("", "$")} AS by_suffix
FROM (SELECT row_id, {trim_upper("cidade")} AS city FROM notary_ledger)
"""

SPLIT_BY_DEVELOPMENT = f"""
SELECT row_id, if(dense_rank() OVER (ORDER BY first_seen) <= 100, 'obra_' || name, '__overflow__')
    AS segment
FROM (
    SELECT row_id, coalesce({trim_upper("empreendimento")}, '') AS name,
        min(row_id) OVER (PARTITION BY name) AS first_seen
    FROM builder_ledger
)
"""

AGENCY_WORKING_SETS = f"""
SELECT chave, movimentacoes_id, money AS valor,
    coalesce({trim_upper("status_titulo")} LIKE '%ABERTO' AND campanha LIKE '%CONSTRUTORA%', false)
        AS for_returns
FROM ({VALID_BUILDER_TITLES})
WHERE {trim_upper("status_titulo")} IN ('ABERTO', 'EM ABERTO', 'VENCIDO', 'A VENCER') AND money > 0.01
"""

PORTFOLIO_PRECEDENCE = f"""
SELECT *, NOT (carteira = by_flow AND by_flow = by_list) AS conflict
FROM (
    SELECT chave, {FLAGGED_PORTFOLIO} AS carteira,
        if({trim_upper("tipo_fluxo")} = 'JUDICIAL', 'judicial', 'extrajudicial') AS by_flow,
        {portfolio_sql(1)} AS by_list
    FROM ({CLEANED_ROWS})
)
"""
