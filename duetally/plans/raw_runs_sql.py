"""DuckDB SQL equivalent of the API run. Mail runs are omitted, as SQL cannot read their archives."""

from duetally.functions.values_sql import blank, digits, trim
from duetally.plans.agency_sql import VALID_REALTY_TITLES
from duetally.plans.debtor_lists_sql import portfolio_sql
from duetally.plans.realty_sql import IS_COLLECTABLE_KIND, REALTY_API_EXTRACT, TITLE_KEY

REALTY_API_RUN = f"""
WITH pulls AS (
    SELECT pull_id, row_number() OVER (ORDER BY max(fetched_at), pull_id) AS recency
    FROM realty_pages GROUP BY pull_id
), items AS (
    SELECT *, {TITLE_KEY} AS chave, {digits("cpf")} AS doc
    FROM ({REALTY_API_EXTRACT}) JOIN pulls USING (pull_id)
), judged AS (
    SELECT *, CASE
        WHEN recency < max(recency) OVER (PARTITION BY chave) THEN 'superseded'
        WHEN {blank("num_venda")} OR {blank("id_parcela")} OR {blank("cpf")}
            OR count(*) OVER (PARTITION BY chave, pull_id) > 1 THEN 'rejected'
        WHEN NOT ({IS_COLLECTABLE_KIND}) THEN 'excluded_kind'
        WHEN chave IN (SELECT chave FROM ({VALID_REALTY_TITLES})) THEN 'at_agency'
        ELSE 'added' END AS outcome
    FROM items
)
SELECT pull_id, page_no, item_no, chave, outcome,
    CASE WHEN outcome = 'added' THEN {portfolio_sql(2, None)} END AS carteira,
    {trim("cpf")} AS cpfcnpj_cliente, vencimento, valor_original AS valor
FROM judged
"""
