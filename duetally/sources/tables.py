"""Schemas and readers for the input tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from duetally.errors import MissingInputError
from duetally.filesystem import FileSystem
from duetally.operators.columns import (
    COLUMN_SYNONYMS,
    plain_name,
    rename_columns,
    require_columns,
)
from duetally.sources.files import read_ledger_files


@dataclass(frozen=True)
class TableSchema:
    """A table's column names and data types.

    Required columns must be present in the input. Other missing columns are added as null, except
    optional ones, which stay absent because jobs act on that: a filter that needs one fails instead
    of silently evaluating every row against null.
    """

    columns: dict[str, str]
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for DataFrameReader.schema."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def _schema(columns: str, required: str, optional: str = "") -> TableSchema:
    """Build a schema from space-separated name[:type] specs; the type defaults to string."""
    column_specs = (column.partition(":") for column in columns.split())
    column_types = {name: data_type or "string" for name, _, data_type in column_specs}
    return TableSchema(column_types, tuple(required.split()), tuple(optional.split()))


_ATTACHMENTS = _schema(
    "attachment_id:bigint received_at:timestamp_ntz sender subject file_name content:binary",
    required="attachment_id received_at sender file_name content",
)

SCHEMAS = {
    "agency_titles": _schema(
        "movimentacoes_id:bigint cod_credor:int cod_campanha:int cod_status:int origem campanha"
        " credor cnpj_credor cpfcnpj_cliente nome_razao_social numero_contrato empreendimento"
        " data_cadastro parcela vencimento valor status_titulo tipo_parcela dt_baixa recebido",
        required="movimentacoes_id cod_credor cod_campanha cod_status origem",
        optional="campanha cpfcnpj_cliente numero_contrato parcela vencimento valor status_titulo",
    ),
    "builder_ledger": _schema(
        "row_id:bigint numero_contrato parcela cpfcnpj_cliente nome_razao_social vencimento valor"
        " status_titulo tipo_parcela data_baixa valor_recebido data_cadastro data_base credor"
        " cnpj_credor empreendimento tel_residencial tel_comercial tel_celular email tipo_fluxo"
        " is_judicial",
        required="row_id numero_contrato parcela cpfcnpj_cliente vencimento valor status_titulo",
        optional="tipo_parcela tipo_fluxo is_judicial",
    ),
    "builder_drops": _schema(
        "row_id:bigint received_at:timestamp_ntz filial data_base:date numero_contrato parcela"
        " cpfcnpj_cliente vencimento valor status_titulo aging",
        required="row_id received_at filial data_base numero_contrato parcela",
    ),
    "realty_ledger": _schema(
        "row_id:bigint codcoligada nome_coligada cliente cpf num_venda parcela id_parcela"
        " vencimento valor_original valor_atualizado tipo_pagto dsc_sit_venda nome_empreendimento"
        " cnpj_empreendimento cnpj_credor observacao_parcela id_negociador telefone email",
        required="row_id num_venda id_parcela cpf vencimento valor_original",
        optional="tipo_pagto dsc_sit_venda",
    ),
    "realty_payments": _schema(
        "num_venda id_parcela honorario_baixado data_recebimento valor_recebido"
        " received_at:timestamp_ntz",
        required="num_venda id_parcela honorario_baixado",
        optional="data_recebimento valor_recebido",
    ),
    "realty_pages": _schema(
        "response_id:bigint pull_id:bigint page_no:int page_size:int http_status:int"
        " fetched_at:timestamp_ntz body",
        required="response_id pull_id page_no page_size http_status body",
    ),
    "notary_ledger": _schema(
        "row_id:bigint protocolo vrtitulo dtanuencia devedor endereco cidade cep cpfcnpj intimado"
        " custas credor dataextracao",
        required="row_id protocolo dtanuencia cpfcnpj custas dataextracao",
    ),
    "notary_costs": _schema(
        "protocolo vr_pago_custas vr_pago_cancelamento",
        required="protocolo",
        optional="vr_pago_custas vr_pago_cancelamento",
    ),
    "notary_lines": _schema(
        "file_id:bigint line_no:int subject line_text",
        required="file_id line_no line_text",
    ),
    "court_cases": _schema(
        "pasta_id:bigint grupo_empresarial numero_cnj cpf_cnpj",
        required="grupo_empresarial numero_cnj cpf_cnpj",
    ),
    "blocked_docs": _schema(
        "arquivo documento consta_credor consta_agencia", required="documento"
    ),
    "mail_files": _ATTACHMENTS,
    "notary_mail": _ATTACHMENTS,
}


def conform_to_schema(
    df: DataFrame, table_name: str, extra_required: Sequence[str] = ()
) -> DataFrame:
    """Rename and cast input columns to match a table's schema, preserving extra columns.

    `extra_required` lists columns that this caller needs beyond those the schema requires.
    """
    if table_name not in SCHEMAS:
        return df
    schema = SCHEMAS[table_name]
    if renames := {c: plain_name(c) for c in df.columns if c != plain_name(c)}:
        df = rename_columns(df, renames)
    for column in (COLUMN_SYNONYMS.keys() & schema.columns.keys()).difference(
        df.columns
    ):
        if synonyms := [c for c in df.columns if c in COLUMN_SYNONYMS[column]]:
            df = df.withColumnRenamed(synonyms[0], column)
    require_columns(df, (*schema.required, *extra_required), table_name)
    input_types = dict(df.dtypes)
    casts = {
        column: (col(column) if column in input_types else lit(None)).cast(data_type)
        for column, data_type in schema.columns.items()
        if input_types.get(column) != data_type
        and (column in input_types or column not in schema.optional)
    }
    return df.withColumns(casts) if casts else df


def read_table(
    spark: SparkSession, folder: str, table_name: str, multiline: bool = True
) -> DataFrame:
    """Read the raw file or folder <table_name>.parquet, falling back to .csv and then .zip.

    Set multiline to False to save a scan if no CSV field contains a line break.
    """
    filesystem = FileSystem(spark, folder)
    base_path = f"{folder}/{table_name}"
    if filesystem.exists(f"{base_path}.parquet"):
        return spark.read.parquet(f"{base_path}.parquet")
    for path in (f"{base_path}.csv", f"{base_path}.zip"):
        if filesystem.exists(path):
            return read_ledger_files(spark, path, multiline=multiline)
    raise MissingInputError(f"there is no table {table_name} in {folder}")


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's Parquet files as they arrive, using its declared schema."""
    if not FileSystem(spark, folder).exists(f"{folder}/{table_name}.parquet"):
        raise MissingInputError(
            f"there is no {table_name}.parquet to follow in {folder}"
        )
    reader = spark.readStream.schema(SCHEMAS[table_name].ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Streaming file sources require a directory or glob; a glob can also match a single file.
    return reader.parquet(f"{folder}/{{{table_name}.parquet}}")
