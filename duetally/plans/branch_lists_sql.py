"""DuckDB SQL reference queries for the branch list batch jobs."""

from duetally.functions.values_sql import amount, day, trim_upper, overdue, trim
from duetally.plans.builder_sql import TITLE_KEY, HAS_COMPLETE_KEY

OVERDUE_AUDIT = f"""
SELECT filial, data_base, count(deviation) AS checked, count(*) - checked AS unchecked,
    count(*) FILTER (deviation > 1) AS off_rows, max(deviation) AS max_deviation,
    coalesce(max_deviation <= 1, false) AS passed
FROM (
    SELECT *, abs(TRY_CAST(regexp_extract({trim("aging")}, '^[0-9]{{1,9}}$') AS INTEGER)
        - {overdue(day("vencimento"), "data_base")}) AS deviation
    FROM (SELECT DISTINCT ON (row_id) * FROM builder_drops)
)
GROUP BY filial, data_base
"""

KEYED_LINES = f"""
SELECT *, {TITLE_KEY} AS chave, {trim_upper("status_titulo")} AS state, {day("vencimento")} AS due,
    {amount("valor")} AS money
FROM builder_drops WHERE {HAS_COMPLETE_KEY}
"""

DELIVERY_CHANGES = f"""
WITH titles AS (
    SELECT *, dense_rank() OVER (PARTITION BY filial ORDER BY data_base) AS list_no
    FROM ({KEYED_LINES})
    QUALIFY row_number() OVER (
        PARTITION BY filial, data_base, chave ORDER BY received_at DESC, row_id DESC) = 1
), earlier AS (SELECT * REPLACE (list_no + 1 AS list_no) FROM titles),
lists AS (SELECT DISTINCT filial, list_no, data_base FROM titles WHERE list_no > 1)
SELECT filial, lists.data_base, chave,
    CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'removed'
        WHEN o.state IS DISTINCT FROM n.state OR o.money IS DISTINCT FROM n.money
        THEN 'changed' END AS change,
    o.state AS old_status, n.state AS new_status, o.money AS old_valor, n.money AS new_valor
FROM titles n FULL JOIN earlier o USING (filial, list_no, chave) JOIN lists USING (filial, list_no)
WHERE change IS NOT NULL
"""
