"""Pure-Python reference implementations of the value parsers, used to verify the Spark versions."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal


def amount(text: str | None) -> Decimal | None:
    cleaned = re.sub("[^0-9,.-]", "", text or "")
    if "," in cleaned or cleaned.count(".") > 1:
        cleaned = cleaned.replace(".", "").replace(",", ".")
    if not re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", cleaned):
        return None
    return Decimal(cleaned).quantize(Decimal("0.01"), ROUND_HALF_UP)


def fee(text: str) -> Decimal:
    text = text.replace("R$", "").strip().replace(" ", "")
    if text.count(",") == 1:
        integer_part, cents = text.split(",")
        text = f"{integer_part.replace('.', '')}.{cents[:2]}"
    elif "," in text or text.count(".") != 1 or len(text.partition(".")[2]) > 2:
        text = text.replace(",", "").replace(".", "")
    return Decimal(text) if re.fullmatch(r"-?\d+\.?\d*", text) else Decimal(0)


def day(text: str) -> date | None:
    date_text = re.split("[ T]", text.strip())[0]
    if re.fullmatch(r"\d\d?/\d\d?/\d{4}", date_text):
        parts = reversed(date_text.split("/"))
    elif re.fullmatch(r"\d{4}-\d\d-\d\d", date_text):
        parts = date_text.split("-")
    else:
        return None
    try:
        return date(*map(int, parts))
    except ValueError:
        return None


def phone(text: str) -> str:
    number = re.sub("[^0-9]", "", text)
    if len(number) > 11:
        number = number.removeprefix("55")
    return number.removeprefix("0")
