"""DuckDB SQL equivalents of the reports."""

from duetally.functions.values_sql import is_in, amount, trim_upper, overdue
from duetally.plans import agency_sql, builder_sql, notary_sql, realty_sql
from duetally.plans.debtor_lists_sql import BLOCKED_DOCUMENTS, LITIGATION_LIST

REJECT_REASON_COUNTS = f"""
WITH verdicts(stage, motivo) AS (
    SELECT 'builder_treat', motivo FROM ({builder_sql.VALIDATED_ROWS})
    UNION ALL SELECT 'agency_treat_builder', motivo FROM ({agency_sql.BUILDER_TITLES})
    UNION ALL SELECT 'notary_treat', motivo FROM ({notary_sql.NOTARY_TREAT})
    UNION ALL SELECT 'agency_treat_notary', motivo FROM ({agency_sql.NOTARY_TITLES})
), sized AS (SELECT *, count(*) OVER (PARTITION BY stage) AS size FROM verdicts)
SELECT stage, reason, count(*) AS row_count, 100 * count(*) / max(size) AS share_pct
FROM (SELECT *, trim(unnest(string_split(motivo, ';'))) AS reason FROM sized)
WHERE reason <> '' GROUP BY stage, reason
"""

QUALITY_PROFILE = f"""
WITH amounts AS (SELECT {amount("valor")} AS money FROM agency_titles)
SELECT 'rows' AS section, 'total' AS item, count(*)::DOUBLE AS measure FROM agency_titles
UNION ALL
SELECT 'rows', 'repeated_parcela', count(parcela) - count(DISTINCT parcela) FROM agency_titles
UNION ALL
SELECT 'nulls', name, value
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM agency_titles) ON COLUMNS(*))
UNION ALL
SELECT 'status_titulo', status_titulo, count(*) FROM agency_titles
WHERE status_titulo IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'campanha', campanha, count(*) FROM agency_titles WHERE campanha IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'valor', 'sum', sum(money) FROM amounts
UNION ALL SELECT 'valor', 'mean', avg(money) FROM amounts
UNION ALL SELECT 'valor', 'median', median(money::DOUBLE) FROM amounts
"""

OVERDUE_BUCKETS = f"""
SELECT coalesce({trim_upper("empreendimento")}, '') AS empreendimento,
    CASE WHEN late IS NULL THEN 'sem_data' WHEN late > 90 THEN '91+' WHEN late > 30 THEN '31-90'
        ELSE '0-30' END AS bucket,
    count(*) AS titles, sum(coalesce(money, 0)) AS total, avg(late) AS mean_days
FROM (SELECT *, {overdue("due")} AS late FROM ({builder_sql.CLEANED_ROWS}))
WHERE state = 'EM ABERTO' GROUP BY 1, 2
"""

NOTARY_CAMPAIGN_SUMMARY = f"""
SELECT campanha, count(*) AS row_count, count(DISTINCT chave) AS protocols,
    count(DISTINCT chave) FILTER (mixed) AS mixed_protocols, count(*) FILTER (mixed) AS mixed_rows,
    sum(coalesce(money, 0)) AS total_custas
FROM (
    SELECT *, count(DISTINCT aging > 1800) OVER (PARTITION BY chave) = 2 AS mixed
    FROM ({notary_sql.TREATED_ROWS})
)
GROUP BY campanha
"""

DEBTOR_EXPOSURE = f"""
WITH debts(creditor, doc, money, due) AS (
    SELECT 1, doc, money, due FROM ({builder_sql.CLEANED_ROWS}) WHERE state = 'EM ABERTO'
    UNION ALL SELECT 2, doc, money, due FROM ({realty_sql.TREATED_ROWS})
    UNION ALL SELECT 3, doc, money, due FROM ({notary_sql.TREATED_ROWS})
    QUALIFY row_number() OVER (PARTITION BY chave, doc ORDER BY row_id) = 1
)
SELECT doc AS documento, count(DISTINCT creditor) AS creditors, count(*) AS titles,
    sum(coalesce(money, 0)) AS total, max({overdue("due")}) AS max_days,
    doc IN (SELECT documento FROM ({LITIGATION_LIST})) AS in_litigation,
    {is_in("doc", BLOCKED_DOCUMENTS)} AS blocked
FROM debts WHERE length(doc) IN (11, 14) GROUP BY doc
"""

CODEBTOR_GROUPS = f"""
WITH RECURSIVE named AS (
    SELECT DISTINCT chave, doc FROM ({notary_sql.TREATED_ROWS}) WHERE length(doc) IN (11, 14)
), links AS (SELECT DISTINCT a.doc, b.doc AS other FROM named a JOIN named b USING (chave)),
reached(doc, origin) AS (
    SELECT doc, doc FROM named
    UNION SELECT other, origin FROM reached JOIN links USING (doc) WHERE origin < other
), members AS (SELECT doc, min(origin) AS group_id FROM reached GROUP BY doc)
SELECT DISTINCT doc AS documento, group_id,
    count(DISTINCT doc) OVER (PARTITION BY group_id) AS group_size,
    count(DISTINCT chave) OVER (PARTITION BY group_id) AS group_protocols
FROM named JOIN members USING (doc)
"""
