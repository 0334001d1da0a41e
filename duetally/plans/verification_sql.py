"""Expected results of the verification jobs, in DuckDB SQL."""

from duetally.functions.values_sql import is_in, digits, trim_upper, key
from duetally.plans import realty_sql
from duetally.plans.agency_sql import BUILDER_TITLES, REALTY_TITLES
from duetally.plans.builder_sql import (
    BUILDER_ADDITIONS,
    BUILDER_RETURNS,
    BUILDER_TWO_VERSION_RUN,
    ELIGIBLE_ROWS,
    CLEANED_ROWS,
)
from duetally.plans.debtor_lists_sql import BLOCKED_DOCUMENTS
from duetally.plans.screening_sql import AGENCY_DEBTORS

_COMMON_CHECKS = {
    "addition_not_at_creditor": ("added", "k NOT IN (FROM listed)"),
    "addition_at_agency": ("added", "k IN (FROM held)"),
    "addition_among_agency_rejects": ("added", "k IN (FROM rejected)"),
    "eligible_unaccounted": ("eligible", "k NOT IN (FROM added UNION FROM held)"),
    "return_not_at_agency": ("returned", "k NOT IN (FROM held)"),
    "return_at_creditor": ("returned", "k IN (FROM listed)"),
}

_REALTY_CHECKS = _COMMON_CHECKS | {
    "return_open_at_creditor": ("returned", "k IN (FROM still_open)"),
    "return_also_settled": ("returned", "k IN (FROM settled)"),
    "settlement_at_creditor": ("settled", "k IN (FROM listed)"),
    "settlement_among_creditor_rejects": ("settled", "k IN (FROM refused)"),
}


def _invariant_report_sql(checks: dict[str, tuple[str, str]]) -> str:
    return "UNION ALL".join(f"""
SELECT '{name}' AS check_name, count(*) AS checked, count(*) FILTER (hit) AS flagged,
    coalesce(array_to_string((list(k ORDER BY k) FILTER (hit))[:10], ','), '') AS examples,
    flagged = 0 AS passed
FROM (SELECT k, {predicate} AS hit FROM {key_set})
""" for name, (key_set, predicate) in checks.items())


RECONCILE_INVARIANTS = f"""
WITH titles AS ({BUILDER_TITLES}),
listed AS (SELECT chave FROM ({CLEANED_ROWS})),
held AS (SELECT chave FROM titles WHERE motivo IS NULL),
rejected AS (SELECT chave FROM titles WHERE motivo IS NOT NULL),
eligible(k) AS (SELECT chave FROM ({ELIGIBLE_ROWS})),
added(k) AS (SELECT parcela FROM ({BUILDER_ADDITIONS})),
returned(k) AS (SELECT parcela FROM ({BUILDER_RETURNS}))
{_invariant_report_sql(_COMMON_CHECKS)}
"""

REALTY_INVARIANTS = f"""
WITH titles AS ({REALTY_TITLES}), treated AS ({realty_sql.TREATED_ROWS}),
listed AS (SELECT chave FROM treated),
still_open AS (SELECT chave FROM treated WHERE {trim_upper("dsc_sit_venda")} IN {realty_sql.OPEN_STATUSES_SQL}),
refused AS (SELECT chave FROM ({realty_sql.REALTY_TREAT}) WHERE NOT valido),
held AS (SELECT chave FROM titles WHERE valido),
rejected AS (SELECT chave FROM titles WHERE NOT valido),
eligible(k) AS (SELECT chave FROM treated WHERE {realty_sql.IS_COLLECTABLE_KIND}),
added(k) AS (SELECT parcela FROM ({realty_sql.REALTY_ADDITIONS})),
returned(k) AS (SELECT parcela FROM ({realty_sql.REALTY_RETURNS})),
settled(k) AS (SELECT DISTINCT numero_doc FROM ({realty_sql.REALTY_SETTLEMENTS}))
{_invariant_report_sql(_REALTY_CHECKS)}
"""

RUN_COMPARISON = f"""
WITH legacy(acao, chave) AS (
    SELECT 'inclusao', parcela FROM ({BUILDER_ADDITIONS})
    UNION ALL SELECT 'devolucao', parcela FROM ({BUILDER_RETURNS})
), pairs(dataset, new_key, old_key) AS (
    SELECT acao, c.chave, l.chave
    FROM ({BUILDER_TWO_VERSION_RUN}) c FULL JOIN legacy l USING (acao, chave)
    UNION ALL SELECT unnest(['inclusao', 'devolucao']), NULL, NULL
)
SELECT dataset, count(new_key) AS current_rows, count(old_key) AS legacy_rows,
    current_rows - legacy_rows AS difference, count(new_key || old_key) AS both_keys,
    current_rows - both_keys AS only_current, legacy_rows - both_keys AS only_legacy
FROM pairs GROUP BY dataset
"""

BLOCKLIST_INCIDENCE = f"""
WITH entries(source, debtor) AS (
    SELECT 'builder_ledger', cpfcnpj_cliente FROM builder_ledger
    UNION ALL SELECT 'agency_titles', cpfcnpj_cliente FROM agency_titles
    UNION ALL SELECT 'builder_additions', cpfcnpj_cliente FROM ({BUILDER_ADDITIONS})
), wanted AS (
    SELECT DISTINCT unnest(['builder_ledger', 'agency_titles', 'builder_additions']) AS source, d
    FROM ({BLOCKED_DOCUMENTS}) blocked(d) WHERE d IS NOT NULL
), found AS (SELECT source, {digits("debtor")} AS d, count(*) AS n FROM entries GROUP BY ALL),
sizes AS (SELECT source, count(*) AS size FROM entries GROUP BY ALL)
SELECT source, d AS documento, coalesce(n, 0) AS hits, coalesce(size, 0) AS source_rows
FROM wanted LEFT JOIN found USING (source, d) LEFT JOIN sizes USING (source)
"""


def _parse_presence_flag(column: str) -> str:
    return f"""CASE WHEN lower({key(column)}) IN ('1', 'true', 'sim', 'yes', 'presente', 'x')
        THEN true WHEN lower({key(column)}) IN ('0', 'false', 'nao', 'ausente', 'nan', 'none', '')
        THEN false END"""


_BUILDER_DEBTORS = f"SELECT nullif({digits('cpfcnpj_cliente')}, '') FROM builder_ledger"

PRESENCE_AUDIT = f"""
SELECT arquivo, count(*) FILTER (ok) AS checked_rows, count(*) FILTER (NOT ok) AS invalid_rows,
    count(*) FILTER (ok AND c_tick > c_real) AS creditor_missing,
    count(*) FILTER (ok AND c_tick < c_real) AS creditor_unexpected,
    count(*) FILTER (ok AND a_tick > a_real) AS agency_missing,
    count(*) FILTER (ok AND a_tick < a_real) AS agency_unexpected
FROM (
    SELECT arquivo, {_parse_presence_flag("consta_credor")} AS c_tick, {_parse_presence_flag("consta_agencia")} AS a_tick,
        c_tick IS NOT NULL AND a_tick IS NOT NULL AS ok,
        {is_in(digits("documento"), _BUILDER_DEBTORS)} AS c_real,
        {is_in(digits("documento"), AGENCY_DEBTORS)} AS a_real
    FROM blocked_docs
)
GROUP BY arquivo
"""
