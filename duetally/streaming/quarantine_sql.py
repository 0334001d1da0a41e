"""DuckDB SQL equivalent of the late-record quarantine stream's final output."""

from duetally.functions.values_sql import amount, day, digits, trim_upper
from duetally.plans.builder_sql import TITLE_KEY

STREAM_LATE_QUARANTINE = f"""
WITH lines AS (
    SELECT filial, data_base, {TITLE_KEY} AS chave, received_at::DATE - data_base > 7 AS late,
        {digits("cpfcnpj_cliente")} AS cpfcnpj_limpo, {trim_upper("status_titulo")} AS status_titulo,
        {day("vencimento")} AS vencimento, {amount("valor")} AS valor
    FROM builder_drops
)
SELECT DISTINCT * FROM lines WHERE NOT late UNION ALL SELECT * FROM lines WHERE late
"""
