"""Import layouts for the agency's system: ordered headers and their source columns.

A layout maps each header to a source column, to a list of candidate columns (the first that exists
is used), or to a Constant. The output column is left blank if none of its sources exist.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from duetally.functions.dates import format_date
from duetally.functions.money import amount_text
from duetally.functions.text import null_to_empty
from duetally.operators.columns import named


@dataclass(frozen=True)
class Constant:
    """A string literal written to every row."""

    text: str


Layout = Mapping[str, str | Sequence[str] | Constant]

RETURNS_LAYOUT: Layout = {
    "CNPJ CREDOR": "cnpj_credor",
    "CPFCNPJ CLIENTE": "cpfcnpj_cliente",
    "NOME / RAZAO SOCIAL": "nome_razao_social",
    "PARCELA": ("parcela", "chave"),
    "VENCIMENTO": ("vencimento", "data_vencimento"),
    "VALOR": ("valor", "valor_parcela"),
    "TIPO PARCELA": "tipo_parcela",
    "DATA DEVOLUCAO": "data_devolucao",
    "STATUS": "status",
}

CONTACTS_LAYOUT: Layout = {
    "CPFCNPJ CLIENTE": "cpfcnpj_cliente",
    "TELEFONE": "telefone",
    "EMAIL": "email",
    "OBSERVACAO": "observacao",
    "NOME": "nome",
    "TELEFONE PRINCIPAL": "telefone_principal",
}

SETTLEMENTS_LAYOUT: Layout = {
    "NOME CLIENTE": "nome_cliente",
    "CPF/CNPJ CLIENTE": "cpfcnpj_cliente",
    "CNPJ CREDOR": "cnpj_credor",
    "NUMERO DOC": "numero_doc",
    "VALOR DA PARCELA": "valor_parcela",
    "DT. VENCIMENTO": "dt_vencimento",
    "STATUS ACORDO": "status_acordo",
    "DT. PAGAMENTO": "dt_pagamento",
    "VALOR RECEBIDO": "valor_recebido",
}


def layout_columns(df: DataFrame, layout: Layout) -> list[Column]:
    """Return the layout's columns as strings: dd/MM/yyyy dates, decimal commas and '' for null."""
    dtypes = dict(df.dtypes)
    return [
        _format_as_text(source, dtypes).alias(header)
        for header, source in layout.items()
    ]


def _format_as_text(
    source: str | Sequence[str] | Constant, dtypes: Mapping[str, str]
) -> Column:
    if isinstance(source, Constant):
        return lit(source.text)
    existing_cols = [
        c for c in ([source] if isinstance(source, str) else source) if c in dtypes
    ]
    if not existing_cols:
        return lit("")
    value = named(existing_cols[0])
    dtype = dtypes[existing_cols[0]]
    if dtype == "date":
        value = format_date(value)
    elif dtype.startswith("decimal"):
        value = amount_text(value)
    elif dtype != "string":
        value = value.cast("string")
    return null_to_empty(value)
