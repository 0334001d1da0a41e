"""Parse the notary's emailed text files into a ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    isnotnull,
    isnull,
    length,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    upper,
    when,
)

from duetally.functions.dates import subject_date
from duetally.functions.logic import first_matching_label
from duetally.functions.text import digits, is_blank, matches_pattern, single_spaced
from duetally.plans.common import accepted, rejected
from duetally.plans.outputs import Output
from duetally.plans.runs import Run, stage
from duetally.sources.text_lines import with_fields

# The field names of a notary file, in header order.
FIELD_NAMES = (
    "Protocolo",
    "VrTitulo",
    "DtAnuencia",
    "Devedor",
    "Endereco",
    "Cidade",
    "Cep",
    "CpfCnpj",
    "Intimado",
    "Custas",
    "Credor",
)
FIELDS = tuple(name.lower() for name in FIELD_NAMES)
LEDGER_LAYOUT = {name: name.lower() for name in (*FIELD_NAMES, "DataExtracao")}
REJECTS_LAYOUT = {name: name for name in ("motivo", "file_id", "line_no", "line_text")}

# Patterns for values that have shifted from their own field into the last one (`credor`).
MISALIGNED_FIELD_PATTERNS = {
    "intimado": r"(?iU:\b(?:true|false|verdadeiro|falso)\b)",
    "cpfcnpj": r"\d{3}\.\d{3}\.\d{3}-\d{2}|\d{2}\.\d{3}\.\d{3}/\d{4}-\d{2}",
    "custas": r"R\$ *[0-9.,]+",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split data lines and collapse whitespace; malformed lines get a `motivo` and null fields."""
    fields = col("fields")
    reason = first_matching_label(
        {
            "formato_nao_reconhecido": size(fields) != len(FIELDS),
            "protocolo_vazio": is_blank(get(fields, 0)),
        }
    )
    validated = with_fields(lines, FIELD_NAMES).withColumn("motivo", reason)
    parsed = validated.withColumn("fields", when(isnull("motivo"), fields))
    field_columns = {
        name: single_spaced(get(fields, index)) for index, name in enumerate(FIELDS)
    }
    return parsed.withColumns(field_columns).drop("fields")


def recover_misaligned_fields(parsed: DataFrame) -> DataFrame:
    """Move the first match of each misaligned-field pattern from `credor` to its field if empty."""
    for column, pattern in MISALIGNED_FIELD_PATTERNS.items():
        is_empty = col(column) == ""
        extracted = regexp_extract("credor", pattern, 0)
        remainder = regexp_replace("credor", rf"(?s)\A(.*?)(?:{pattern})", "$1")
        parsed = parsed.withColumns(
            {
                column: when(is_empty, extracted).otherwise(col(column)),
                "credor": when(is_empty, remainder).otherwise(col("credor")),
            }
        )
    return parsed.withColumn("credor", single_spaced("credor"))


def standardise_fields(parsed: DataFrame) -> DataFrame:
    """Standardise flags, fees, postcodes and consent timestamps where the format is recognised."""
    flag = lower("intimado")
    postcode = digits("cep")
    consent_date = col("dtanuencia")
    normalised_flag = first_matching_label(
        {"True": flag.isin("true", "verdadeiro"), "False": flag.isin("false", "falso")}
    )
    time_suffixes = {
        " 00:00:00": matches_pattern(consent_date, r"\d{2}/\d{2}/\d{4}"),
        ":00": matches_pattern(consent_date, r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}"),
    }
    return parsed.withColumns(
        {
            "intimado": coalesce(normalised_flag, "intimado"),
            "custas": regexp_replace(upper("custas"), r"R\$| ", ""),
            "cep": when(length(postcode) == 8, postcode).otherwise(col("cep")),
            "dtanuencia": concat(consent_date, first_matching_label(time_suffixes, "")),
        }
    )


def build_ledger(parsed: DataFrame, *id_columns: str) -> DataFrame:
    """Clean the valid lines whose email subject has a date, using it as the extraction date."""
    dated = accepted(parsed).withColumn("dataextracao", subject_date("subject"))
    ledger = standardise_fields(
        recover_misaligned_fields(dated.filter("dataextracao IS NOT NULL"))
    )
    return ledger.select(*id_columns, *FIELDS, "dataextracao")


@stage("notary_extract", "notary/extract")
def extract_stage(run: Run, out: Output) -> DataFrame:
    """Store and export the ledger rows of the dated text files, and report the undated ones."""
    lines = run.table("notary_lines")
    rows = out.store(
        build_ledger(parse_lines(lines), "file_id", "line_no"), rows_out=count("*")
    )
    files = lines.groupBy("file_id", "subject").agg(count("*").alias("lines"))
    out.export("refused_files", files.filter(subject_date("subject").isNull()))
    out.export("ledger", rows, LEDGER_LAYOUT)
    return rows


def notary_text_parse(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Parse fixed-width or ';'-delimited notary files, keeping malformed lines for review."""
    run = Run(spark, data_dir, **options)
    lines = run.table("notary_lines")
    with run.output("notary/text_parse") as out:
        parsed = parse_lines(lines.drop("subject"))
        rejected_text = when(isnotnull("motivo"), col("line_text"))
        counts = {"lines_parsed": count("protocolo"), "lines_ignored": count("motivo")}
        rows = out.store(parsed.withColumn("line_text", rejected_text), **counts)
        out.export("rejected", rejected(rows), REJECTS_LAYOUT)
        out.record(lines, lines_read=count("*"))
    return rows.select("file_id", "line_no", "motivo", *FIELDS)


def notary_extract(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the notary's ledger from its text files, taking each date from the email subject.

    Settlements use that date, so a file without one is rejected and reported.
    """
    return Run(spark, data_dir, **options).publish(extract_stage)
