"""DuckDB SQL equivalent of the payment stream's final output."""

from duetally.functions.values_sql import trim_upper
from duetally.plans.agency_sql import VALID_REALTY_TITLES
from duetally.plans.realty_sql import FEE_EARNING_PAYMENTS

STREAM_PAYMENT_MATCHES = f"""
WITH feed AS (SELECT DISTINCT * FROM realty_payments)
SELECT chave, count(*) AS payments, sum(coalesce(valor_recebido, 0)) AS total_recebido,
    max(data_recebimento) AS ultimo_recebimento, money AS valor,
    coalesce(total_recebido >= money, false) AS quitado
FROM ({VALID_REALTY_TITLES}) h JOIN ({FEE_EARNING_PAYMENTS}) p USING (chave)
WHERE {trim_upper("status_titulo")} = 'ABERTO' GROUP BY chave, money
"""
