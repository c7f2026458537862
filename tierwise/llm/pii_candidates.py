"""Extract candidate PII spans and their format and context features in Spark SQL.

Each kind has a strict generator, whose matches are certain if they pass validation, and loose ones
that allow many false positives. Generators run independently, so their spans may overlap.

The patterns use lookbehinds and possessive quantifiers so that Java's regex engine runs in linear
time and constant stack depth on any input. The strict patterns match the same text as their
unoptimized equivalents.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tierwise.functions.literals import array, literal, literal_at
from tierwise.operators.frames import extend, project, explode_records

KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 28


class CandidateGenerator(NamedTuple):
    """Proposes leftmost non-overlapping matches; those that satisfy ``check`` are certain."""

    kind: str
    pattern: str
    check: str = "false"


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_AT = r"(?: ?[\[(]at[\])] ?| ?@ ?)"
_SPELLED_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        "true",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(groups, part -> coalesce(try_cast(part AS INT) <= 255, false))",
    ),
    CandidateGenerator(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        "length(digits) BETWEEN 16 AND 19 AND passes_luhn",
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", "length(digits) BETWEEN 8 AND 15"
    ),
    # Email addresses obfuscated to evade scrapers.
    CandidateGenerator(
        "email",
        rf"(?i)(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++(?:{_AT}| at (?={_DOMAIN_LABEL}{_SPELLED_DOT}))"
        rf"{_DOMAIN_LABEL}(?:(?:\.|{_SPELLED_DOT}){_DOMAIN_LABEL})*+",
    ),
    # IPv6 addresses.
    CandidateGenerator(
        "ip", "(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+"
    ),
    # Card numbers in standard digit groups, even when adjacent to other numbers.
    CandidateGenerator(
        "card",
        "(?<![0-9])[0-9]{4}[ .-]?[0-9]{4,6}[ .-]?[0-9]{4,5}(?:[ .-]?[0-9]{4})?(?![0-9])",
    ),
    # Phone numbers without a country code.
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:(?:\([0-9]{2,5}\)|[0-9]{2,5}+)(?:[ ./-][0-9]{2,8}+){1,4}+|[0-9]{7,12}+)"
        "(?![0-9])",
    ),
)
# No generator can match a text that does not match this pattern.
_PREFILTER_PATTERN = r"[0-9@:]|[\[( ](?i:at[\])]|dot[\]) ])"

# Context keywords: cues for each PII kind, cues for non-PII numbers, and units after quantities.
_PII_CUES = {
    "email": "e-?mail|mail|contact|write|reach|correo|courriel",
    "ip": "ip|ipv6|address|host|client|server|login",
    "card": "card|visa|mastercard|amex|payment|karte|carte|tarjeta",
    "phone": "call|phone|tel|mobile|cell|fax|telefon|téléphone|teléfono",
}
_NON_PII_CUES = (
    "order|invoice|isbn|serial|tracking|version|build|ref|sku|total|price|pages|ticket"
)
_UNITS = "eur|usd|km|kg|bytes|units|people|am|pm|utc"


def _count_chars(characters: str) -> str:
    return f"regexp_count(value, {literal(f'[{characters}]')})"


def _any_word_pattern(words: str) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})"


_FEATURES = {
    "kind_number": "kind",
    "char_count": "length(value)",
    "digit_count": "length(digits)",
    "letter_count": _count_chars("A-Za-z"),
    "space_count": _count_chars(" "),
    "dash_count": _count_chars("-"),
    "dot_count": _count_chars("."),
    "colon_count": _count_chars(":"),
    "bracket_count": _count_chars(r"(\["),
    "group_count": "size(groups)",
    "first_group": "coalesce(length(get(groups, 0)), 0)",
    "last_group": "coalesce(length(get(groups, size(groups) - 1)), 0)",
    "leading_zero": "startswith(digits, '0')",
    "leading_plus": "startswith(value, '+')",
    "issuer_prefix": "digits RLIKE '^(?:4|5[1-5]|3[47]|6011|65)'",
    "luhn": "passes_luhn",
    "date_like": f"value RLIKE {literal(r'^(?:\d\d[./-]\d\d[./-])?(?:19|20)\d\d(?:$|[ ./-])')}",
    "domain_like": f"value RLIKE {literal(r'(?i)(?:\.|dot[\]) ] ?)[a-z]{2,6}$')}",
    "glued_left": f"before RLIKE {literal(r'(?:[\p{L}\d_]|\d[.,-])\z')}",
    "glued_right": f"after RLIKE {literal(r'^(?:[\p{L}\d_]|[.,-]\d)')}",
    "number_left": f"before RLIKE {literal(r'(?:[\d)] |\+)\z')}",
    "number_right": f"after RLIKE {literal(r'^ \d')}",
    "own_cue": f"regexp_like(before, {literal_at((_any_word_pattern(_PII_CUES[kind]) for kind in KINDS), 'kind')})",
    "other_cue": f"before RLIKE {literal(_any_word_pattern(_NON_PII_CUES))}",
    "unit_after": f"after RLIKE {literal('^ ?' + _any_word_pattern(_UNITS))}",
}
FEATURES = tuple(_FEATURES)

# Each digit's contribution to the Luhn checksum, in undoubled and doubled positions.
_LUHN_DIGIT_VALUES = (
    "array(array(0, 1, 2, 3, 4, 5, 6, 7, 8, 9), array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9))"
)
_PASSES_LUHN = f"""IF(length(digits) BETWEEN 12 AND 19,
    aggregate(sequence(1, length(digits)), 0,
              (total, back) -> total + {_LUHN_DIGIT_VALUES}[1 - back % 2][int(substr(digits, -back, 1))]
    ) % 10 = 0, false)"""


def find_candidate_spans(texts: DataFrame) -> DataFrame:
    """Return a row per match: ``doc_id``, ``kind``, ``start``, ``end`` and ``certain``.

    ``kind`` is an index into KINDS. The integer FEATURES columns follow. ``texts`` must have
    unique ids.
    """
    generator_records = [
        {
            "generator": str(index),
            "pattern": literal(generator.pattern),
            "matches": f"regexp_extract_all(text, {literal(generator.pattern)}, 0)",
        }
        for index, generator in enumerate(CANDIDATE_GENERATORS)
    ]
    prefiltered = texts.filter(f"text RLIKE {literal(_PREFILTER_PATTERN)}")
    with_matches = explode_records(
        prefiltered, generator_records, keep=["doc_id", "text"]
    ).filter("size(matches) > 0")

    # Derive offsets and context from the text between each generator's matches.
    with_gaps = project(
        with_matches, "doc_id", "generator", "matches", gaps="split(text, pattern)"
    )
    zipped = "arrays_zip(matches, gaps, slice(gaps, 2, size(matches)))"
    zipped = (
        f"CAST({zipped} AS ARRAY<STRUCT<value: STRING, gap: STRING, next_gap: STRING>>)"
    )
    matches = project(
        with_gaps.selectExpr(
            "doc_id", "generator", f"posexplode({zipped}) AS (place, it)"
        ),
        "doc_id",
        "generator",
        "place",
        value="it.value",
        step="length(it.gap) + length(it.value)",
        before=f"right(it.gap, {CONTEXT_CHARS})",
        after=f"left(it.next_gap, {CONTEXT_CHARS})",
    )
    with_offsets = extend(
        matches.filter("value IS NOT NULL"),
        end="sum(step) OVER (PARTITION BY doc_id, generator ORDER BY place)",
    )
    candidates = extend(
        with_offsets,
        kind=literal_at(
            (KINDS.index(generator.kind) for generator in CANDIDATE_GENERATORS),
            "generator",
        ),
        groups="regexp_extract_all(value, '[0-9]+', 0)",
        digits="array_join(groups, '')",
        passes_luhn=_PASSES_LUHN,
    )
    return project(
        candidates,
        "doc_id",
        "kind",
        "end",
        start="end - length(value)",
        certain=f"{array(generator.check for generator in CANDIDATE_GENERATORS)}[generator]",
        **{name: f"int({feature})" for name, feature in _FEATURES.items()},
    )
