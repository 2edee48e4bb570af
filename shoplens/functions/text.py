"""Text normalization for listing names and URLs, and sale-keyword flags.

All functions are built from JVM-side expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IDEOGRAPHIC_SPACE = "　"

# Sale keywords that mark a listing name as discounted.
DISCOUNT_KEYWORDS: tuple[str, ...] = (
    "セール",
    "ｾｰﾙ",
    "sale",
    "off",
    "オフ",
    "ｵﾌ",
    "割引",
    "値下げ",
    "タイムセール",
    "半額",
)

# Bracketed tags deleted from names, in this order: lenticular, full-width
# parentheses, ASCII parentheses. Each pattern is one span with no closing
# bracket inside; nesting is not tracked.
BRACKET_PATTERNS: tuple[str, ...] = ("【[^】]*】", "（[^）]*）", r"\([^)]*\)")

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
ASCII_SPACE_RUN = r"[\t\n\x0B\f\r ]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_text(s: Column | str) -> Column:
    """Replace U+3000 with a space, then lower-case (Unicode)."""
    return F.lower(F.translate(_col(s), IDEOGRAPHIC_SPACE, " "))


def ascii_lower(s: Column | str) -> Column:
    """Lower-case ASCII letters only; every other character is kept."""
    return F.translate(_col(s), _UPPER, _LOWER)


def strip_bracketed(s: Column | str, patterns: tuple[str, ...] = BRACKET_PATTERNS) -> Column:
    """Delete every bracketed span, one bracket kind after another."""
    out = _col(s)
    for pattern in patterns:
        out = F.regexp_replace(out, pattern, "")
    return out


def canonical_name(name: Column | str) -> Column:
    """Listing name reduced to the text that identifies the product.

    Folds U+3000 and case, deletes bracketed tags, collapses runs of ASCII
    white space to one space and trims. NULL stays NULL; an empty result
    stays empty.
    """
    collapsed = F.regexp_replace(strip_bracketed(fold_text(name)), ASCII_SPACE_RUN, " ")
    return F.trim(collapsed)


def canonical_url(url: Column | str) -> Column:
    """The URL text before the first ``?`` or ``#``; NULL if that part is empty."""
    return F.regexp_substr(_col(url), F.lit("^[^?#]+"))


def product_key(url: Column | str, name: Column | str) -> Column:
    """Key that groups listings of one product: canonical URL, else canonical name."""
    return F.coalesce(canonical_url(url), canonical_name(name))


def contains_keyword(name: Column | str, keyword: str) -> Column:
    """True when the name contains the keyword, ASCII letters compared without case.

    NULL for a NULL name.
    """
    return F.instr(ascii_lower(name), keyword.lower()) > 0


def has_discount_keyword(name: Column | str, keywords: tuple[str, ...] = DISCOUNT_KEYWORDS) -> Column:
    """Lenient sale flag: some keyword occurs anywhere in the name. Never NULL."""
    folded = ascii_lower(name)
    hit = F.lit(False)
    for kw in keywords:
        hit = hit | (F.instr(folded, kw.lower()) > 0)
    return F.coalesce(hit, F.lit(False))


def name_is_keyword(name: Column | str, keywords: tuple[str, ...] = DISCOUNT_KEYWORDS) -> Column:
    """Whole-name sale flag: the folded name equals one keyword. Never NULL."""
    return F.coalesce(fold_text(name).isin(list(keywords)), F.lit(False))
