"""Text data for the corpus tests. All of it, including the spam, is synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for synthetic languages; the last two share no script with the others.
SYLLABLES = {
    "aa": "the ing and er on re st ed ly wh ou tion".split(),
    "bb": "ung keit sch ein ver ich ü pf tz ge ber au".split(),
    "cc": "que eau ment oi ç é aux ier elle ai vi tre".split(),
    "dd": "про ост ени ать ко ва ны ли ще жу".split(),
    "ee": "και το της που να με για από".split(),
}


def prose(seed: object, words: int = 60, lang: str = "aa") -> str:
    """Generate sentences of random words, deterministically for the given arguments."""
    rng, parts = random.Random(f"{seed} {lang}"), []
    for _ in range(words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        starts_sentence = not parts or parts[-1].endswith(".")
        parts.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choice([""] * 10 + [".", ","])
        )
    return " ".join(parts)


def spam(seed: int, words: int = 60) -> str:
    """Generate spam text with symbols, pipe separators, all caps or repeated words."""
    parts = prose(seed, words).split()
    return [
        " ".join(part + "$#%"[len(part) % 3] * 3 for part in parts),
        " | ".join(parts),
        " ".join(part.upper() + "!!" for part in parts),
        " ".join([parts[0]] * words),
    ][seed % 4]


LONG_TEXT = "\n".join(prose(f"long {line}", 50) for line in range(1200))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, prose("twice")),
    (4, prose("twice")),
    (5, prose("first under its id")),
    (5, prose("second under its id")),
    (None, prose("nameless")),
    (None, None),
    (-7, "one"),
    (2**62, LONG_TEXT),
    (9, "x" * 100_000),
    (10, "\x00 e\u0301 \xa0  İß 中文 \U0001f600 <|endoftext|> ~ a~"),
]

CLASHING_NAMES = (
    "row_key row key content bucket page link slot block node label stratum quality rung passed"
    " lines hash rank pieces piece length number place lot chunks _salt prefix"
    " keep_id kept score ids n_words n_shingles component_id license spans removed_blocks"
).split()


def documents(spark, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang]) tuples; the other columns are null."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
