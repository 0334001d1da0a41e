"""Business settings for the daily runs, as agreed with each creditor."""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import date

from duetally import defaults
from duetally.errors import require_choice, require_list
from duetally.functions.keys import HYPHENATED_KEY_PATTERN

BUILDER_FILTERS = ("status", "kind", "overdue", "blocked")


@dataclass(frozen=True)
class Policy:
    """Settings for collecting, settling and returning titles. Defaults match current agreements.

    builder_kinds: the instalment types to collect and settle.
    builder_min_days: minimum days overdue of a debtor's oldest title before any is collected.
    builder_filters_off: the BUILDER_FILTERS to disable when selecting titles to collect.
    builder_key_pattern: the regex that an agency title's key must match.
    builder_needs_kind: whether to reject agency titles with no instalment type.
    builder_return_campaigns: if set, limit returns to campaigns containing one of these values.
    builder_unites_block_lists: extend the manually maintained block lists with always_blocked and
        the debtors of titles that the agency has cancelled.
    always_blocked: the inline entries of the combined block list.
    realty_uncollected_kinds: the payment types that the agency never collects.
    realty_settlement_campaigns: the accepted spellings of the campaign in which titles are settled.
    unreturned_statuses: agency statuses that exclude a title from returns.
    notary_recent_days: the maximum age, in days, of a protest in the recent-protests campaign.
    reference_day: overrides the reference date stated in a ledger.
    reference_day_columns: candidate reference date columns; the first that yields a date is used.
    ledger_label: overrides the default reference date note on contacts and settlements.
    returns_on_reference_day: date returns with the ledger's reference date instead of the run date.
    """

    builder_kinds: Sequence[str] = ("PROSOLUTO", "ITBI", "EVOLUCAO DE OBRA")
    builder_min_days: int = 90
    builder_filters_off: Sequence[str] = ()
    builder_key_pattern: str = HYPHENATED_KEY_PATTERN
    builder_needs_kind: bool = False
    builder_return_campaigns: Sequence[str] = ()
    builder_unites_block_lists: bool = False
    always_blocked: Sequence[str] = defaults.ALWAYS_BLOCKED_DOCUMENTS
    realty_uncollected_kinds: Sequence[str] = ("PERMUTA", "FINANCIAMENTO FIXO")
    realty_settlement_campaigns: Sequence[str] = (
        "000041 - IMOBILIARIA",
        "000041-IMOBILIARIA",
        "IMOBILIARIA 41",
    )
    unreturned_statuses: Sequence[str] = ()
    notary_recent_days: int = 1800
    reference_day: date | None = None
    reference_day_columns: Sequence[str] = (
        "data_base",
        "data_referencia",
        "data_extracao",
    )
    ledger_label: str | None = None
    returns_on_reference_day: bool = False

    def __post_init__(self):
        for setting in fields(self):
            if isinstance(setting.default, tuple):
                require_list(setting.name, getattr(self, setting.name))
        for name in self.builder_filters_off:
            require_choice("a filter", name, BUILDER_FILTERS)


STANDARD_POLICY = Policy()
