"""DuckDB SQL equivalents of the cross-creditor, export and ledger merge jobs."""

from duetally.functions.values_sql import RUN_DAY, digits
from duetally.plans.agency_sql import VALID_BUILDER_TITLES
from duetally.plans.builder_sql import (
    BUILDER_ADDITIONS,
    BUILDER_RETURNS,
    BUILDER_SETTLEMENTS,
)
from duetally.plans.notary_sql import NOTARY_ADDITIONS, NOTARY_SETTLEMENTS
from duetally.plans.realty_sql import (
    REALTY_ADDITIONS,
    REALTY_RETURNS,
    REALTY_SETTLEMENTS,
)


def _segment_summary_sql(
    creditor: str, action: str, query: str, segment: str = "carteira"
) -> str:
    amount_col = "valor_parcela" if action == "settlements" else "valor"
    return f"""
SELECT '{creditor}' AS creditor, '{action}' AS action, {segment} AS segment, count(*) AS rows_out,
    count(DISTINCT nullif({digits("cpfcnpj_cliente")}, '')) AS debtors,
    sum(coalesce({amount_col}, 0)) AS total
FROM ({query}) GROUP BY 3
"""


ALL_CREDITORS_RUN = "UNION ALL".join(
    [
        _segment_summary_sql("builder", "additions", BUILDER_ADDITIONS),
        _segment_summary_sql("builder", "settlements", BUILDER_SETTLEMENTS),
        _segment_summary_sql("builder", "returns", BUILDER_RETURNS),
        _segment_summary_sql("realty", "additions", REALTY_ADDITIONS),
        _segment_summary_sql("realty", "settlements", REALTY_SETTLEMENTS, "grupo"),
        _segment_summary_sql("realty", "returns", REALTY_RETURNS),
        _segment_summary_sql("notary", "additions", NOTARY_ADDITIONS, "campanha"),
        _segment_summary_sql(
            "notary",
            "settlements",
            NOTARY_SETTLEMENTS,
            "if(motivo IS NULL, 'com_custas', 'checagem')",
        ),
    ]
)

LAYOUT_EXPORT = f"""
SELECT coalesce(COLUMNS(*), '') FROM (
    SELECT * REPLACE (strftime(vencimento, '%d/%m/%Y') AS vencimento,
        replace(valor::VARCHAR, '.', ',') AS valor,
        strftime(data_devolucao, '%d/%m/%Y') AS data_devolucao)
    FROM ({BUILDER_RETURNS})
)
"""

AGENCY_LEDGER_MERGE = f"""
SELECT chave, movimentacoes_id,
    CASE WHEN s.numero_doc IS NOT NULL THEN 'baixado'
        WHEN r.parcela IS NOT NULL THEN 'devolvido' ELSE 'inalterado' END AS situacao,
    coalesce(s.dt_pagamento, r.data_devolucao) AS data_evento, money AS valor, s.valor_recebido
FROM ({VALID_BUILDER_TITLES}) h
LEFT JOIN ({BUILDER_SETTLEMENTS}) s ON s.numero_doc = chave
LEFT JOIN ({BUILDER_RETURNS}) r ON r.parcela = chave
UNION ALL
SELECT parcela, NULL, 'incluido', {RUN_DAY}, valor, NULL FROM ({BUILDER_ADDITIONS})
"""
