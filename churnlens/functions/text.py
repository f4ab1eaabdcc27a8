"""Column functions for text codes: trimming, title case, lookups, keyword rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_literal(mapping: Mapping) -> Column:
    """A literal map column built from a Python dict."""
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def strip_whitespace(c) -> Column:
    """Remove all leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def title_letter_runs(c) -> Column:
    """Every run of letters becomes upper-case first, lower-case after.

    Other characters are kept as they are, so ``R&D`` stays ``R&D`` and
    ``research & development`` becomes ``Research & Development``.  Unlike
    ``initcap`` a letter after ``&`` or ``.`` starts a new run.
    """
    tokens = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L})"), 1)
    cased = F.transform(tokens, lambda t: F.concat(F.upper(F.substring(t, 1, 1)),
                                                   F.lower(F.substring(t, 2, 1 << 30))))
    return F.when(_col(c).isNull(), None).otherwise(F.array_join(cased, ""))


def standardize_text(c) -> Column:
    """Strip white space, then title-case each letter run."""
    return title_letter_runs(strip_whitespace(c))


def recode(c, mapping: Mapping) -> Column:
    """Exact dictionary lookup; an unmapped value becomes null."""
    return F.try_element_at(map_literal(mapping), _col(c))


def replace_synonyms(c, mapping: Mapping) -> Column:
    """Whole-value replacement; an unmapped value passes through unchanged."""
    return F.coalesce(F.try_element_at(map_literal(mapping), _col(c)), _col(c))


def keyword_bucket(c, rules: Sequence[tuple[str, Sequence[str]]], default: str) -> Column:
    """First rule whose keyword occurs in the lower-cased value wins; null stays null."""
    low = F.lower(_col(c))
    out = None
    for label, words in rules:
        cond = None
        for w in words:
            hit = low.contains(w.lower())
            cond = hit if cond is None else (cond | hit)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    out = F.lit(default) if out is None else out.otherwise(default)
    return F.when(_col(c).isNull(), None).otherwise(out)


def prefixed_id(prefix: str, key) -> Column:
    """Identifier ``<prefix>_<key>``."""
    return F.concat(F.lit(f"{prefix}_"), _col(key).cast("string"))


def matches_any(c, words: Sequence[str]) -> Column:
    """True where the text contains any of ``words`` in any letter case; null text is false."""
    pattern = "(?i)(" + "|".join(words) + ")"
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))
