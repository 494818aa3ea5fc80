"""Text cleaning as native Column expressions.

All functions take and return :class:`pyspark.sql.Column`, so they stay
inside whole-stage codegen and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when stripping text (Python's
# ``str.isspace`` set): ASCII controls tab to carriage return, the four
# information separators, space, next-line, no-break space and the Unicode
# space separators. ``trim`` only removes the plain space.
WHITESPACE_CLASS = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_EDGE_SPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
# Alternating runs of letters and non-letters, used for title case.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove all leading and trailing white space, tabs included."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def null_if_in(c, tokens, ignore_case: bool = False) -> Column:
    """NULL when the value is one of ``tokens`` (placeholder text), else the value."""
    c = _col(c)
    if ignore_case:
        probe = F.lower(c)
        tokens = [t.lower() for t in tokens]
    else:
        probe = c
    return F.when(~probe.isin(*tokens) | probe.isNull(), c)


def is_blank_or_nan(c) -> Column:
    """True for NULL, empty after stripping, or the text ``nan`` in any case."""
    s = strip_text(c)
    return _col(c).isNull() | (s == "") | (F.lower(s) == "nan")


def title_case(c) -> Column:
    """Strip, then capitalise every run of letters; ``Nan`` becomes NULL.

    ``toys_and games`` gives ``Toys_And Games`` and ``non-binary`` gives
    ``Non-Binary``; ``initcap`` would split on spaces only.
    """
    runs = F.regexp_extract_all(strip_text(c), F.lit(_LETTER_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)),
                                  F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r))
    out = F.array_join(cased, "")
    return F.when(_col(c).isNotNull() & (out != "Nan"), out)


# Genders the operational store accepts, in title case.
GENDERS = ["Male", "Female", "Other", "Non-Binary", "Prefer Not To Say"]


def standardize_gender(c) -> Column:
    """Title-case the gender and keep it only if it is an accepted value."""
    t = title_case(c)
    return F.when(t.isin(*GENDERS), t)


def student_job_level(title, level) -> Column:
    """The job level is ``N/A`` when the job title is exactly ``Student``."""
    return F.when(_col(title) == "Student", F.lit("N/A")).otherwise(_col(level))


def tokenize_card(c) -> Column:
    """Unsalted SHA-256 hex of the card text as given; NULL or ``nan`` in any case gives NULL."""
    c = _col(c)
    return F.when(F.lower(c) != "nan", F.sha2(c, 256))
