"""DuckDB SQL equivalents of the value parsers.

The *_sql modules next to the jobs are reference implementations in plain SQL over the input
tables, using windows and subqueries that need not scale. They share no code with the jobs, which
are tested against them.
"""

RUN_DAY = "DATE '2025-10-31'"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def trim(text: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def trim_upper(text: str) -> str:
    """Build SQL that trims and upper-cases the text."""
    return f"upper({trim(text)})"


def collapse_whitespace(text: str) -> str:
    """Build SQL that trims the text and collapses each run of whitespace to a single space."""
    return f"trim(regexp_replace({text}, '{WHITESPACE_PATTERN}+', ' ', 'g'))"


def digits(text: str) -> str:
    """Build SQL that keeps only digits; null becomes ''."""
    return f"regexp_replace(coalesce({text}, ''), '[^0-9]', '', 'g')"


def keep_word_characters(text: str, extra_chars: str = "") -> str:
    """Build SQL that keeps only letters, digits, underscores and extra_chars; null becomes ''."""
    return rf"regexp_replace(coalesce({text}, ''), '[^\pL\pN_{extra_chars}]', '', 'g')"


def blank(text: str, *null_words: str) -> str:
    """Build a predicate that matches null, blank text or any of null_words."""
    literals = ", ".join(f"'{null_word}'" for null_word in ("", *null_words))
    return f"(coalesce({trim_upper(text)}, '') IN ({literals}))"


def key(*components: str) -> str:
    """Build SQL that concatenates the trimmed components into a title key."""
    return (
        "("
        + " || '-' || ".join(
            f"coalesce({trim(component)}, '')" for component in components
        )
        + ")"
    )


def day(text: str) -> str:
    """Build SQL that parses the date at the start of the text."""
    date_pattern = r"(?s)^(\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d)([ T].*)?$"
    date_text = f"regexp_extract({trim(text)}, '{date_pattern}', 1)"
    return f"try_strptime({date_text}, ['%d/%m/%Y', '%Y-%m-%d'])::DATE"


def extract_subject_date(text: str) -> str:
    """Build SQL that extracts the date from an email subject."""
    date_text = rf"regexp_extract({text}, '(?i)do dia{WHITESPACE_PATTERN}+(\d\d?[/-]\d\d?[/-]\d{{4}})', 1)"
    return f"try_strptime(replace({date_text}, '-', '/'), '%d/%m/%Y')::DATE"


def overdue(due_date: str, as_of: str = RUN_DAY) -> str:
    """Build SQL for days overdue: 0 if not yet due, null if due_date is null."""
    return f"(CASE WHEN {due_date} > {as_of} THEN 0 ELSE {as_of} - {due_date} END)"


def amount(text: str) -> str:
    """Build SQL that parses a monetary amount."""
    cleaned = f"regexp_replace({text}, '[^0-9,.-]', '', 'g')"
    number = f"""CASE WHEN {text} LIKE '%,%' OR {text} LIKE '%.%.%'
        THEN replace(replace({cleaned}, '.', ''), ',', '.') ELSE {cleaned} END"""
    return rf"TRY_CAST(regexp_extract({number}, '^-?(\d+\.?\d*|\.\d+)$') AS DECIMAL(18, 2))"


def is_in(value: str, candidates: str) -> str:
    """Build an IN predicate over a list or single-column subquery, coalescing null to false."""
    return f"coalesce({value} IN ({candidates}), false)"
