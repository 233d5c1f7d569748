"""Keyword rules that decide whether a lease text carries the compliance clause.

A lease is compliant when it mentions the defect disclosure and either the FICA
identity check or a verification.  Matching is on the lower-cased text; white
space and hyphens are not normalised, so a phrase broken over two lines does
not match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLIANT = "COMPLIANT"
NON_COMPLIANT = "NON_COMPLIANT"
ERROR_EMPTY = "ERROR_EMPTY"

#: Keyword groups of the standard rule: every group must match, any term within a group.
STANDARD_TERMS = (("defect disclosure",), ("fica", "verification"))
#: The two-term rule of the catalog load: both terms must match.
TWO_TERMS = (("defect disclosure",), ("fica",))

# A term matches as a whole word when no letter, digit or underscore touches it.
_WORD_EDGE_BEFORE = r"(?<![\p{L}\p{N}_])"
_WORD_EDGE_AFTER = r"(?![\p{L}\p{N}_])"


def _term_match(lowered: Column, term: str, whole_word: bool) -> Column:
    if not whole_word:
        return lowered.contains(term)
    pattern = _WORD_EDGE_BEFORE + _regex_escape(term) + _WORD_EDGE_AFTER
    return lowered.rlike(pattern)


def _regex_escape(term: str) -> str:
    return "".join("\\" + ch if not (ch.isalnum() or ch == " ") else ch for ch in term)


def matches_terms(text: Column, groups=STANDARD_TERMS, whole_word: bool = False) -> Column:
    """AND over groups of an OR over terms, on ``lower(text)``; null text gives null."""
    lowered = F.lower(text)
    condition = None
    for group in groups:
        any_term = None
        for term in group:
            hit = _term_match(lowered, term, whole_word)
            any_term = hit if any_term is None else (any_term | hit)
        condition = any_term if condition is None else (condition & any_term)
    return condition


def compliance_status(text: Column, groups=STANDARD_TERMS, whole_word: bool = False) -> Column:
    """'COMPLIANT' when the rule matches, otherwise (null text included) 'NON_COMPLIANT'."""
    return F.when(matches_terms(text, groups, whole_word), F.lit(COMPLIANT)).otherwise(
        F.lit(NON_COMPLIANT))


def three_state_status(text: Column, groups=STANDARD_TERMS, whole_word: bool = False) -> Column:
    """Like :func:`compliance_status`, but a null or empty text is 'ERROR_EMPTY'.

    Text made only of white space is not empty and is classified normally.
    """
    return (F.when(text.isNull() | (text == F.lit("")), F.lit(ERROR_EMPTY))
            .otherwise(compliance_status(text, groups, whole_word)))
