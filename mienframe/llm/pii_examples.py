"""Synthetic labeled sentences for training a PII model when no annotated data is available.

In a format, ``#`` stands for a digit, ``!`` for a digit from 2 to 8, ``%`` for a hexadecimal digit,
``?`` for a lowercase letter, ``^`` for an uppercase letter or digit, and ``*`` for any letter or
digit.
"""

from __future__ import annotations

import json
import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "!": "2345678",
    "%": "0123456789abcdef",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}

# For each PII type: formats that are PII in any context, formats that are PII only after a
# context prefix, and those prefixes.
_PII_FORMATS = {
    "email": (
        [
            "???.##@?????.org",
            "????[at]??????[dot]com",
            "????? (at) ????.de",
            "??? at ????? dot net",
        ],
        [],
        ["e-mail: ", "write to ", "contact "],
    ),
    "ip": (
        ["1##.##.#.##", "2001:db8:%%%%::%%%", "%%%%:%%%%:%%%:%%%%:%%:%%%%:%%%%:#%%%"],
        [],
        ["client ", "login from ", "IP address: "],
    ),
    "card": (
        [
            "4###############",
            "5### #### #### ####",
            "4###-####-####-####",
            "37#############",
        ],
        [
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "#### ###### #####",
        ],
        ["card number: ", "Visa ", "paid by card ", "tarjeta "],
    ),
    "phone": (
        [
            "(!##) 555-####",
            "!##-555-####",
            "!##.555.####",
            "+!# ### #######",
            "+1 (!##) 555-####",
        ],
        [
            "555-####",
            "0## #######",
            "0# ## ## ## ##",
            "##########",
            "0###/######",
            "### ### ###",
        ],
        ["phone: ", "call me on ", "Tel. ", "mobile ", "fax "],
    ),
    "ssn": (
        ["1##-!#-!###"],
        ["1##!#!###", "1## !# !###"],
        ["SSN ", "social security number: ", "ssn="],
    ),
    "iban": (
        [
            "DE00 #### #### #### #### ##",
            "FR00#######################",
            "ES00 #### #### #### #### ####",
        ],
        [],
        ["IBAN: ", "transfer to ", "Konto "],
    ),
    "secret": (
        ["AKIA#" + 15 * "^", "ghp_#" + 35 * "*", "sk-#" + 31 * "*"],
        ["#" + length * symbol for symbol in "%*^" for length in (7, 11, 19, 31, 39)],
        ['token = "', "API_KEY=", "password: ", "passwd=", "Bearer ", '"secret": "'],
    ),
}
_NON_PII_FORMATS = [
    "20##-0!-1#",
    "1#.0!.20##",
    "1#:!#:!#",
    "19##-20##",
    "# ### ###",
    "#.########",
    "## ## # ## ### #",
    "978-#-###-#####-#",
    "#.#.!###.!###",
    "+#.##",
    "+# (###) ## ## ## ## ## ## ## ## ##",
    "XZ##^^^^^^^^^^^^",
    "look at the dot above",
    "????_????????_?????_v#",
    "%%%%%%%#-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "???/????????/20##/???????",
]
_NON_PII_PREFIXES = [
    "order ",
    "invoice #",
    "version ",
    "commit ",
    "ISBN ",
    "total: ",
    'id = "',
    "sha=",
]
_FILLER_WORDS = "the a of and we it was then here see also more from with under new last every".split()


def _with_iban_check_digits(iban: str) -> str:
    compact = iban.replace(" ", "")
    number = int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4]))
    return f"{iban[:2]}{98 - number % 97:02}{iban[4:]}"


def _with_luhn_digit(card: str, error: int) -> str:
    digits = [int(char) for char in reversed(card[:-1]) if char.isdigit()]
    total = sum(digits[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[::2])
    return f"{card[:-1]}{(error - total) % 10}"


def _generate_sentence(rng: random.Random) -> dict:
    kind = rng.choice(list(_PII_FORMATS))
    unambiguous, ambiguous, prefixes = _PII_FORMATS[kind]
    cases = [
        (True, unambiguous + ambiguous, prefixes),
        (True, unambiguous, [""]),
        (False, ambiguous, [""]),
        (False, _NON_PII_FORMATS, [""]),
        (False, ambiguous or _NON_PII_FORMATS, _NON_PII_PREFIXES),
    ]
    is_pii, templates, prefixes = rng.choice([case for case in cases if case[1]])
    template = rng.choice(templates)
    value = "".join(
        rng.choice(_PLACEHOLDER_CHARSETS.get(symbol, symbol)) for symbol in template
    )
    if kind == "iban" and template in unambiguous:
        value = _with_iban_check_digits(value)
    if kind == "card" and template in unambiguous + ambiguous:
        value = _with_luhn_digit(value, error=int(template in ambiguous))
    before = " ".join(
        [*rng.sample(_FILLER_WORDS, rng.randrange(6)), rng.choice(prefixes)]
    )
    after = '"' * before.endswith('"') + rng.choice(
        ["", ".", ", then more", " and so on"]
    )
    span = {"kind": kind, "start": len(before), "end": len(before) + len(value)}
    return {"text": before + value + after, "spans": [span] if is_pii else []}


def generate_synthetic_examples(
    spark: SparkSession, n_sentences: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate (``text``, ``spans``) rows, each containing one PII value or one hard negative."""
    rng = random.Random(seed)
    sentences = json.dumps([_generate_sentence(rng) for _ in range(n_sentences)])
    schema = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(sentences), schema))
    )
