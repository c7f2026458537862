"""Generate synthetic annotated sentences to bootstrap the PII model without hand-labelled data.

All names, addresses and numbers are randomly generated. Each sentence contains either PII, in a
standard or obfuscated format, or a hard negative, with or without a preceding cue word.
"""

import random
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators.frames import literal_table

EXAMPLES_SCHEMA = "doc_id long, text string, spans array<struct<kind: string, start: long, end: long>>"

# Placeholders: # is a digit, N a digit from 2 to 9, X a hex digit, W a word and O an octet.
_PII_FORMATS = {
    "email": (
        "W@W.com",
        "W.W##@W.W.org",
        "W [at] W [dot] com",
        "W.W(at)W.de",
        "W#[at]W[dot]net",
        "W at W dot org",
        "W @ W.fr",
    ),
    "ip": (
        "O.O.O.O",
        "2001:db8:XXXX:XXXX:XXX:XXXX:XX:XXXX",
        "2001:db8::XXXX:XXX",
        "fe80::XXXX:XXXX:XXXX:XXXX",
    ),
    "card": (
        "4###############",
        "4### #### #### ####",
        "4###.####.####.####",
        "51##############",
        "54##-####-####-####",
        "6011 #### #### ####",
        "37## ###### #####",
        "34#############",
    ),
    "phone": (
        "+1 (N##) 555-####",
        "+N# N## #######",
        "+N# # ## ## ## ##",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N ## ## ## ##",
        "0N# #### ####",
        "0N## #######",
        "0N#/#######",
    ),
}
_PII_PREFIXES = {
    "email": ("email ", "E-Mail: ", "write to ", "contact ", "correo: "),
    "ip": ("IP ", "client ", "login from ", "host address "),
    "card": ("card ", "Visa: ", "card number ", "payment with ", "tarjeta "),
    "phone": ("call ", "Tel. ", "phone: ", "mobile ", "Fax: ", "Telefon "),
}
# Formats that count as PII only when preceded by a PII cue word.
_AMBIGUOUS_FORMATS = {"phone": ("N#########", "N## ### ###", "N##-####", "N######")}
_NON_PII_FORMATS = (
    "##",
    "####",
    "######",
    "N########",
    "1#########",
    "19##-20##",
    "20##-0N-1#",
    "1#.0N.20##",
    "0N/1#/19##",
    "20##-1#-0N 1#:N#:##",
    "1#:N#:##",
    "##.##",
    "###-###",
    "N# ### ###",
    "## ## ## ##",
    "978-#-##-######-#",
    "978##########",
    "1############",
    "9###############",
    "1#################",
    "N###################",
    "1### 2### 3### 4###",
    "1#.#.N####.###",
    "+N#.#",
    "+N ###",
    "X" * 40,
    "X" * 64,
    "XXXXXXa##########bXXXXXXX",
    "XXXXXXc#########",
    "0##########fXXXXXXXX",
    "XXXf4###############cXXXX",
    "N#########eXXXXXXXX",
    "XXXXXXXXXd0N#######",
    "W@#",
    "W@W",
    "## @ ##.##",
    "W (at) W",
)
_NON_PII_PREFIXES = (
    "order ",
    "invoice ",
    "ISBN ",
    "serial: ",
    "tracking ",
    "ref ",
    "build ",
)
_SUFFIXES = (" ", " ", " ", ". ", ", ", "\n", ") ")
_UNITS = (" EUR ", " km ", " bytes ", " people ", " UTC ")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` sentences annotated with their PII ``spans``."""
    return literal_table(
        spark, _generate_sentences(count, random.Random(seed)), EXAMPLES_SCHEMA
    )


def _generate_sentences(
    count: int, rng: random.Random
) -> Iterator[tuple[int, str, list[dict]]]:
    for doc_id in range(count):
        kind = rng.choice(list(_PII_FORMATS))
        is_pii = rng.random() < 0.5
        has_cue = rng.random() < 0.5
        suffixes = _SUFFIXES
        if is_pii:
            formats = _PII_FORMATS[kind] + (
                _AMBIGUOUS_FORMATS.get(kind, ()) if has_cue else ()
            )
            prefixes = _PII_PREFIXES[kind]
        else:
            # An order number can have the same format as a card or phone number.
            lookalike_formats = (
                _PII_FORMATS[kind][3:] if has_cue and kind in ("card", "phone") else ()
            )
            formats = (
                _NON_PII_FORMATS + _AMBIGUOUS_FORMATS.get(kind, ()) + lookalike_formats
            )
            prefixes = _NON_PII_PREFIXES
            suffixes = _SUFFIXES + _UNITS

        value = _fill_template(rng.choice(formats), rng)
        # A mistyped card number is nearly as sensitive, so leave some with an invalid check digit.
        if is_pii and kind == "card" and rng.random() < 0.7:
            value = _with_check_digit(value)
        before = _fill_template(
            rng.choice(("", "W ", "W W, ", "W W W W W ", "W.\n", "W ## ")), rng
        )
        before += rng.choice(prefixes) if has_cue else ""
        after = rng.choice(suffixes) + _fill_template(
            rng.choice(("", "W", "W W W.", "W, W")), rng
        )
        span = {"kind": kind, "start": len(before), "end": len(before) + len(value)}
        yield doc_id, before + value + after, [span] if is_pii else []


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[2:]),
        "X": lambda: rng.choice(string.hexdigits[:16]),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9))),
        "O": lambda: str(rng.randint(1, 254)),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _with_check_digit(card_number: str) -> str:
    digits = [int(char) for char in reversed(card_number[:-1]) if char.isdigit()]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return card_number[:-1] + str(-luhn_sum % 10)
