"""Unpivot phone and e-mail columns into deduplicated contact rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, lower, when

from duetally.functions.identity import has_length
from duetally.functions.text import digits, null_to_empty, trimmed
from duetally.operators.dedupe import first_per_key
from duetally.operators.summaries import explode_records


def extract_contact_candidates(
    df: DataFrame,
    debtor_col: str,
    name_col: str,
    phone_cols: Sequence[str],
    email_cols: Sequence[str],
    phone_lengths: Sequence[int] | None = None,
) -> DataFrame:
    """Return one row per source row and contact column, flagging valid contacts as `usable`.

    A valid phone has digits and, if phone_lengths is given, one of those lengths. A valid e-mail
    contains an '@'.
    """
    contact_exprs = [(True, digits(column)) for column in phone_cols]
    contact_exprs += [(False, null_to_empty(trimmed(column))) for column in email_cols]
    exploded = explode_records(
        *[
            {"is_phone": lit(is_phone), "contact": expr}
            for is_phone, expr in contact_exprs
        ]
    )
    contact = col("contact")
    is_valid_phone = (
        contact != "" if phone_lengths is None else has_length(contact, phone_lengths)
    )
    is_usable = when(col("is_phone"), is_valid_phone).otherwise(contact.contains("@"))
    candidates_df = df.select(
        debtor_col, "row_id", null_to_empty(trimmed(name_col)).alias("nome"), exploded
    )
    return candidates_df.withColumn("usable", is_usable)


def deduplicate_contacts(candidates_df: DataFrame, debtor_col: str) -> DataFrame:
    """Deduplicate each debtor's usable contacts case-insensitively, keeping the earliest row."""
    usable_df = (
        candidates_df.filter("usable")
        .drop("usable")
        .withColumn("_contact", lower("contact"))
    )
    return first_per_key(
        usable_df, [debtor_col, "is_phone", "_contact"], ["row_id"]
    ).drop("_contact")


def format_contact_rows(contacts_df: DataFrame, note: Column) -> DataFrame:
    """Map contacts to the agency's import schema, with one phone or e-mail per row."""
    is_phone = col("is_phone")
    contact = col("contact")
    return contacts_df.select(
        "cpfcnpj_cliente",
        when(is_phone, contact).otherwise("").alias("telefone"),
        when(is_phone, "").otherwise(contact).alias("email"),
        note.alias("observacao"),
        "nome",
        lit("1").alias("telefone_principal"),
    )


def sort_contacts_for_import(contacts_df: DataFrame) -> DataFrame:
    """Sort contacts for import: phones before e-mails, then by document and name."""
    is_email = col("telefone") == ""
    return contacts_df.orderBy(is_email, "cpfcnpj_cliente", "nome", "telefone", "email")


def contact_counts() -> dict[str, Column]:
    """Return aggregate expressions that count the phones and e-mails in contact rows."""
    return {
        "phones": F.expr("count_if(telefone != '')"),
        "emails": F.expr("count_if(email != '')"),
    }


def contact_candidate_counts(debtor_col: str) -> dict[str, Column]:
    """Return aggregate expressions that count usable, unusable and duplicate usable candidates."""
    is_usable = col("usable")
    distinct_count = count_distinct(
        debtor_col, "is_phone", when(is_usable, lower("contact"))
    )
    return {
        "created": count_if(is_usable),
        "discarded": count_if(~is_usable),
        "deduplicated": count_if(is_usable) - distinct_count,
    }
