"""DuckDB SQL reference queries for the audit jobs."""

from duetally.functions.values_sql import overdue
from duetally.plans.agency_sql import VALID_BUILDER_TITLES
from duetally.plans.builder_sql import OPEN_AGENCY_TITLES, CLEANED_ROWS

_JOINED_TITLES = f"""
SELECT *, CASE
    WHEN (state IN ('EM ABERTO', 'VENCIDO')) IS NOT TRUE THEN 'STATUS_CREDOR'
    WHEN (cod_status = 0) IS NOT TRUE THEN 'STATUS_AGENCIA'
    WHEN (valor_credor <> 0 AND gap * 20 <= abs(valor_credor)) IS NOT TRUE THEN 'TOLERANCIA_VALOR'
    WHEN (cod_campanha IN (12, 13)) IS NOT TRUE THEN 'CAMPANHAS_ATIVAS'
    WHEN ({overdue("due")} <= 90) IS NOT TRUE THEN 'VENCIMENTO' END AS regra_falha,
    valor_credor <> 0 AND gap * 2 > abs(valor_credor) AS over_half,
    CASE WHEN valor_credor > 10000 OR over_half THEN 'ALTA'
        WHEN valor_credor >= 1000 THEN 'MEDIA' ELSE 'BAIXA' END AS prioridade
FROM (
    SELECT chave, c.money AS valor_credor, a.money AS valor_agencia, c.state, c.due, cod_status,
        cod_campanha, abs(c.money - a.money)::DECIMAL(30, 2) AS gap,
        nullif(c.doc, '') <> nullif(a.doc, '') AS other_debtor,
        CASE WHEN a.chave IS NULL THEN 'CREDITOR_ONLY'
            WHEN c.chave IS NULL THEN 'AGENCY_ONLY' ELSE 'BOTH' END AS side
    FROM ({CLEANED_ROWS}) c FULL JOIN ({VALID_BUILDER_TITLES}) a USING (chave)
)
"""

RETURN_ANALYSIS = f"""
SELECT chave, valor_credor, valor_agencia, gap AS diferenca, regra_falha,
    CASE WHEN valor_agencia = 0 THEN 'PAGAMENTO_CONFIRMADO'
        WHEN over_half THEN 'ACORDO_REALIZADO'
        WHEN cod_status = 1 THEN 'STATUS_ALTERADO'
        WHEN cod_campanha IN (12, 13) THEN 'CRITERIOS_GERAIS'
        ELSE 'CAMPANHA_ENCERRADA' END AS motivo,
    prioridade
FROM ({_JOINED_TITLES}) WHERE side = 'BOTH'
"""

RETURN_FINANCIALS = f"""
SELECT dimension, item, count(*) AS titles, sum(valor_credor) AS total_credor,
    sum(valor_agencia) AS total_agencia, sum(gap) AS total_diferenca,
    avg(valor_credor) AS media_credor
FROM (
    SELECT *, unnest(['total', 'campanha', 'prioridade', 'faixa']) AS dimension,
        unnest(['total', cod_campanha::VARCHAR, prioridade,
            CASE WHEN valor_credor <= 1000 THEN 'ate_1000'
                WHEN valor_credor <= 5000 THEN '1000_a_5000'
                WHEN valor_credor <= 10000 THEN '5000_a_10000' ELSE 'acima_10000' END]) AS item
    FROM ({_JOINED_TITLES}) WHERE side = 'BOTH' AND regra_falha IS NULL
)
GROUP BY ALL
"""

LEDGER_DIVERGENCES = f"""
SELECT chave, side AS origem, valor_credor, valor_agencia,
    coalesce(valor_credor, 0) - coalesce(valor_agencia, 0) AS diferenca,
    CASE WHEN side = 'CREDITOR_ONLY' THEN 'AUSENTE_AGENCIA'
        WHEN side = 'AGENCY_ONLY' THEN 'AUSENTE_CREDOR'
        WHEN len(hits) > 1 THEN 'MULTIPLAS_DIVERGENCIAS'
        ELSE coalesce(hits[1], 'SEM_DIVERGENCIA') END AS tipo_divergencia
FROM (
    SELECT *, list_distinct([
        if(gap > 0.01 AND gap * 1000 > abs(valor_credor), 'VALOR_DIFERENTE', NULL),
        if(state IN ('EM ABERTO', 'VENCIDO') AND cod_status = 1
            OR state IN ('PAGO', 'BAIXADO') AND cod_status = 0, 'STATUS_INCOMPATIVEL', NULL),
        if(other_debtor, 'CPF_INCONSISTENTE', NULL),
        if(gap IS NULL, 'DADOS_AUSENTES', NULL)]) AS hits
    FROM ({_JOINED_TITLES}) WHERE NOT (side = 'BOTH' AND regra_falha IS NULL)
)
"""

LEDGER_AUDIT = f"""
SELECT chave, origem, tipo_divergencia, valor_credor, valor_agencia, diferenca,
    CASE WHEN tipo_divergencia = 'MULTIPLAS_DIVERGENCIAS' OR v > 50000 THEN 'CRITICA'
        WHEN clash AND (v > 10000 OR d > 5000) THEN 'ALTA'
        WHEN clash AND (v > 1000 OR d > 500) THEN 'MEDIA'
        WHEN tipo_divergencia = 'SEM_DIVERGENCIA' OR origem <> 'BOTH' THEN 'INFO'
        ELSE 'BAIXA' END AS severidade,
    severidade NOT IN ('INFO', 'BAIXA') AS requer_acao
FROM (
    SELECT *, abs(coalesce(valor_credor, 0)) AS v, abs(diferenca) AS d,
        tipo_divergencia IN ('VALOR_DIFERENTE', 'STATUS_INCOMPATIVEL') AS clash
    FROM ({LEDGER_DIVERGENCES})
)
"""

AUDIT_COVERAGE = f"""
WITH audit AS ({LEDGER_AUDIT})
SELECT dimension, item, count(*) AS titles,
    100 * count(*) / (SELECT count(*) FROM audit) AS share_pct,
    sum(coalesce(valor_credor, 0)) AS total_credor,
    sum(coalesce(valor_agencia, 0)) AS total_agencia,
    sum(diferenca) AS total_diferenca, max(abs(diferenca)) AS maior_diferenca
FROM (
    SELECT *, unnest(['total', 'origem', 'tipo_divergencia', 'severidade']) AS dimension,
        unnest(['total', origem, tipo_divergencia, severidade]) AS item
    FROM audit
)
GROUP BY dimension, item
"""

DEBTOR_MISMATCHES = f"""
SELECT c.doc AS documento_credor, a.doc AS documento_agencia, count(*) AS titles,
    sum(coalesce(a.money, 0)) AS total_charged, min(chave) AS first_chave
FROM ({CLEANED_ROWS}) c JOIN ({OPEN_AGENCY_TITLES}) a USING (chave)
WHERE nullif(c.doc, '') <> nullif(a.doc, '') GROUP BY ALL
"""
