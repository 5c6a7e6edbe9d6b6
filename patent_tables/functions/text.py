"""Column expressions for the text rules of patent pages and stored rows.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage codegen; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that Python's str.strip() treats as white space: ASCII
# tab, line feed, vertical tab, form feed, carriage return, the four
# information separators, space, next line, no-break space, ogham space
# mark, en quad through hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Citation markers: examiner, third party and family-to-family citations.
EXAMINER_MARK = "*"
THIRD_PARTY_MARK = "\u2020"  # dagger
FAMILY_MARK = "\u2021"  # double dagger

# Value stored in every text column of a placeholder citation row.
PLACEHOLDER = "0"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c: Column | str) -> Column:
    """Strip leading and trailing white space in the broad Unicode sense."""
    return F.btrim(_col(c), F.lit(PY_WHITESPACE))


def py_rstrip(c: Column | str) -> Column:
    return F.rtrim(_col(c), F.lit(PY_WHITESPACE))


def sanitize(c: Column | str) -> Column:
    """Replace each ';', newline and tab by one space; runs are kept, CR stays."""
    return F.translate(_col(c), ";\n\t", "   ")


def paren_count(c: Column | str) -> Column:
    """Integer between the first '(' and the next '(' or ')'.

    NULL when there is no '(' or the text there is not a plain integer
    (``1,234`` fails); white space around the number is allowed.
    """
    inner = F.split_part(F.split_part(_col(c), F.lit("("), F.lit(2)), F.lit(")"), F.lit(1))
    inner = py_strip(inner)
    return F.when(inner.rlike(r"^[+-]?[0-9]+\z"), inner.try_cast("int"))


def citation_number(c: Column | str) -> Column:
    """Cited number as stored: spaces and newlines removed, stripped, marker kept."""
    return py_strip(F.translate(_col(c), " \n", ""))


def citation_origin(c: Column | str) -> Column:
    """Who made a citation, read from the marker kept in the cited number."""
    c = _col(c)
    return (
        F.when(c.contains(EXAMINER_MARK), F.lit("examiner"))
        .when(c.contains(THIRD_PARTY_MARK), F.lit("third_party"))
        .when(c.contains(FAMILY_MARK), F.lit("family_to_family"))
        .otherwise(F.lit(""))
    )


def literature_title(c: Column | str) -> Column:
    """Literature reference text: every '*' removed, then stripped."""
    return py_strip(F.translate(_col(c), "*", ""))


def fold_text(pieces: Column | str) -> Column:
    """Append pieces with no separator, sanitising and stripping after each one.

    The running fold ``acc = strip(sanitize(acc + piece))`` equals the
    right-stripped sanitised pieces joined and then stripped once, because
    the accumulator never holds ';', newline, tab or edge white space. The
    joined form is linear in the text length; NULL pieces are skipped.
    """
    cleaned = F.transform(_col(pieces), lambda x: py_rstrip(sanitize(x)))
    return py_strip(F.array_join(cleaned, ""))


def cited_number(c: Column | str) -> Column:
    """Cited number for analysis: markers and all white space removed."""
    marks = EXAMINER_MARK + THIRD_PARTY_MARK + FAMILY_MARK
    return F.translate(_col(c), marks + PY_WHITESPACE, "")


def digits_int(c: Column | str) -> Column:
    """Integer value of a text made only of ASCII digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def is_placeholder_row(
    patent_citation: Column | str,
    publication_date: Column | str,
    assignee: Column | str,
    title: Column | str,
) -> Column:
    """True for the row of zeros that stands for an absent citation section."""
    cols = [_col(x) for x in (patent_citation, publication_date, assignee, title)]
    cond = F.lit(True)
    for x in cols:
        cond = cond & F.coalesce(x == F.lit(PLACEHOLDER), F.lit(False))
    return cond
