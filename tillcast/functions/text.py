"""Text cleaning and catalog-key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters removed from the ends of text: ASCII white space
# and control separators, NEL, no-break space, ogham space mark, the
# U+2000..U+200A spaces, line / paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
# The same set as a regex character class, for inner white-space runs. Visible
# ASCII is ruled out first, as telling it from every member takes far longer.
WHITE_SPACE_CLASS = "[[^!-~]&&[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITE_SPACE) + "]]"
# Values that the exports use for "missing" once trimmed; matched exactly.
NULL_TOKENS = ("", "nan", "None", "NA", "null")


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (a character-set
    trim, no regular expression)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def clean_text(c: Column | str) -> Column:
    """Stripped text, with empty and null-like tokens turned into NULL."""
    s = strip_space(c)
    return F.when(~s.isin(*NULL_TOKENS), s)


def norm_key(c: Column | str) -> Column:
    """Matching key: NULL -> '', lower-case, trimmed, single inner spaces,
    no space just inside or outside a parenthesis."""
    s = strip_space(F.lower(F.coalesce(_col(c), F.lit(""))))
    s = F.regexp_replace(s, WHITE_SPACE_CLASS + "+", " ")
    # runs are single spaces now, so plain replacements remove the space on
    # either side of a parenthesis (cheaper than a second regex)
    for old, new in (("( ", "("), (" (", "("), (" )", ")"), (") ", ")")):
        s = F.replace(s, F.lit(old), F.lit(new))
    return s


def product_label(name: Column | str, variant: Column | str) -> Column:
    """Display label: the name, or ``name (variant)`` when a variant is set."""
    v = _col(variant)
    return F.when(v.isNull() | (v == "-"), _col(name)).otherwise(
        F.concat(_col(name), F.lit(" ("), v, F.lit(")")))


def split_items(items: Column | str) -> Column:
    """Array of the comma-separated parts of an item list, each stripped,
    empty parts removed. NULL input gives an empty array."""
    parts = F.split(F.coalesce(_col(items), F.lit("")), ",")
    return F.filter(F.transform(parts, strip_space), lambda x: x != "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
