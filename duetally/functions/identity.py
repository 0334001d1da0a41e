"""Normalise and validate debtors' tax IDs (CPF/CNPJ) and phone numbers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, when

from duetally.functions.logic import ColumnOrName, first_matching_label
from duetally.functions.text import digits, is_blank

PERSON_DIGITS = 11
COMPANY_DIGITS = 14
DOCUMENT_DIGITS = (PERSON_DIGITS, COMPANY_DIGITS)
PHONE_DIGITS = (10, 11)


def has_length(text: ColumnOrName, lengths: Iterable[int]) -> Column:
    """Return true if the text has one of the given lengths."""
    return F.length(text).isin(list(lengths))


def masked_document(text: ColumnOrName) -> Column:
    """Format an individual (CPF) or company (CNPJ) tax ID with its official punctuation.

    Values with any other number of digits only have whitespace removed; null and 'nan' become ''.
    """
    id_digits = digits(text)
    cpf = regexp_replace(id_digits, "(...)(...)(...)(..)", "$1.$2.$3-$4")
    cnpj = regexp_replace(id_digits, "(..)(...)(...)(....)(..)", "$1.$2.$3/$4-$5")
    return (
        when(F.length(id_digits) == PERSON_DIGITS, cpf)
        .when(F.length(id_digits) == COMPANY_DIGITS, cnpj)
        .when(is_blank(text, "NAN"), "")
        .otherwise(regexp_replace(text, r"(?U)\s+", ""))
    )


def document_kind(masked: ColumnOrName) -> Column:
    """Classify a formatted tax ID as 'CNPJ', 'CPF' or 'OUTRO' by its length."""
    length = F.length(masked)
    return first_matching_label({"CNPJ": length == 18, "CPF": length == 14}, "OUTRO")


def national_phone(text: ColumnOrName) -> Column:
    """Return a phone number's digits without the country code 55 and the trunk prefix 0.

    55 is also an area code, so it is only stripped from numbers longer than 11 digits.
    """
    return regexp_replace(digits(text), r"\A(?:55(?=.{10}))?0?", "")


def is_phone(text: ColumnOrName) -> Column:
    """Return true if the digit count matches an area code plus a landline or mobile number."""
    return has_length(digits(text), PHONE_DIGITS)
