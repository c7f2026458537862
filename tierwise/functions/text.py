"""SQL expressions for parsing raw source strings: product names, categories and snapshot dates."""

import re

from tierwise.functions.literals import literal

# Placeholder strings that represent a missing category.
NULL_PLACEHOLDERS = ("", "NA", "N/A", "None")


def contains_word(text: str, word: str) -> str:
    """Check whether ``word`` is a substring of ``text``, ignoring case for ASCII letters only."""
    return f"{text} RLIKE {literal('(?i)' + re.escape(word))}"


def missing_as_null(text: str) -> str:
    """Replace missing-category placeholders with null, leaving other values unchanged."""
    return f"IF({text} IN ({', '.join(map(literal, NULL_PLACEHOLDERS))}), NULL, {text})"


def month_key(date_text: str) -> str:
    """Extract the yyyy-MM prefix of a date string without validating it."""
    return f"substr({date_text}, 1, 7)"


def parse_snapshot_date(date_text: str) -> str:
    """Parse the yyyy-MM-dd prefix of a string, returning null if it is not a valid date.

    A cast alone is too lenient: it trims spaces and accepts ``2024``, ``2024-1-5`` and year 0000.
    Checking the positions of the dashes and the last digit, plus a minimum year, rejects those
    without running a regular expression on every snapshot.
    """
    is_well_formed = f"""instr({date_text}, '-') = 5 AND substr({date_text}, 8, 1) = '-'
                  AND substr({date_text}, 10, 1) BETWEEN '0' AND '9' AND {date_text} >= '0001'"""
    return f"IF({is_well_formed}, try_cast(substr({date_text}, 1, 10) AS DATE), NULL)"
