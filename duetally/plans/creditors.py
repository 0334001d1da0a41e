"""Creditor definitions and the codes used in the agency's import files."""

from dataclasses import dataclass

from duetally.errors import require_choice


@dataclass(frozen=True)
class Creditor:
    """A creditor and its identifiers in the agency and law office systems.

    If `campaigns` is non-empty, only titles in those campaigns belong to its ledger. If
    `merges_reimports` is set, titles that were reimported unchanged are deduplicated.
    """

    name: str
    code: int
    group: str
    tax_id: str
    campaigns: tuple[int, ...] = ()
    merges_reimports: bool = False


BUILDER = Creditor("builder", 1, "CONSTRUTORA", "99.999.991/0001-00")
REALTY = Creditor(
    "realty", 2, "IMOBILIARIA", "99.999.992/0001-00", merges_reimports=True
)
NOTARY = Creditor("notary", 3, "CARTORIO", "99.999.993/0001-00", campaigns=(60, 80, 96))
CREDITORS = {creditor.name: creditor for creditor in (BUILDER, REALTY, NOTARY)}

PORTFOLIOS = ("judicial", "extrajudicial")
SETTLED_STATUS = "2"
RETURNED_STATUS = "98"


def get_creditor(name: str) -> Creditor:
    """Look up a creditor by name, raising an error that lists the valid names if it is unknown."""
    require_choice("creditor", name, CREDITORS)
    return CREDITORS[name]
