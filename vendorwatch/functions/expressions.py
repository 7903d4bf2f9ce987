"""Column expressions for cleaning and classifying inspection data.

Every function maps Columns to a Column built from ``pyspark.sql.functions``
only, so the work stays in the JVM inside whole-stage code generation.
Column arguments may be names or Column objects.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Defect labels in priority order: a line of free text that contains the
# pattern is replaced whole by the label.
DEFECT_LABELS: list[tuple[str, str]] = [
    ("Functional", "Functional"),
    ("Dimensional", "Dimensional"),
    ("Foreign Particulate", "Foreign Particulate"),
    ("Packaging/Labeling", "Labeling"),
    ("Visual", "Visual"),
]

# Dispositions kept as they are, and those folded into another one.
KEPT_DISPOSITIONS = ("Return to Supplier", "Accept As Is")
FOLDED_DISPOSITIONS = {"Forward to QA": "Accept As Is"}
UNKNOWN_DISPOSITION = "unknown"

# Export result words and the stored result codes they stand for.
RESULT_CODES = {"PASS": "A", "FAIL": "R"}

# Text that a missing value turns into when keys are built from strings.
NULL_ITEM_TOKEN = "NONE"
NULL_VENDOR_TOKEN = "None"
NULL_MATERIAL_TOKEN = "NAN"
NULL_FAMILY_TOKEN = "nan"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.trim(_col(c), F.lit(UNICODE_WHITESPACE))


def normalize_key(c: ColumnOrName, null_token: str | None = None) -> Column:
    """Upper-case and strip a key; a null becomes ``null_token`` first if given."""
    c = _col(c).cast("string")
    if null_token is not None:
        c = F.coalesce(c, F.lit(null_token))
    return strip_whitespace(F.upper(c))


def pad_item(c: ColumnOrName, width: int = 5) -> Column:
    """Left-pad an all-ASCII-digit value shorter than ``width`` with zeros.

    Longer values, values with any other character and null are unchanged
    (``lpad`` alone would truncate longer values).
    """
    c = _col(c)
    return F.when(c.rlike(rf"^[0-9]{{1,{width - 1}}}\z"), F.lpad(c, width, "0")).otherwise(c)


def normalize_defect_code(c: ColumnOrName) -> Column:
    """Rewrite each line of a defect text to the first defect label it contains.

    Lines are split at ``\\n`` only (``(?d)``), so a ``\\r`` stays part of its
    line and is replaced with it. Lines without a label and null pass through.
    """
    out = _col(c)
    for pattern, label in DEFECT_LABELS:
        out = F.regexp_replace(out, F.lit(f"(?d).*\\Q{pattern}\\E.*"), F.lit(label))
    return out


def normalize_disposition(c: ColumnOrName) -> Column:
    """Keep the known dispositions, fold aliases, and map everything else to 'unknown'."""
    c = _col(c)
    out = F.when(c.isin(*KEPT_DISPOSITIONS), c)
    for raw, target in FOLDED_DISPOSITIONS.items():
        out = out.when(c == raw, F.lit(target))
    return out.otherwise(F.lit(UNKNOWN_DISPOSITION))


def map_result(c: ColumnOrName) -> Column:
    """Export result word to stored code: PASS → A, FAIL → R, anything else → null."""
    c = _col(c)
    out = None
    for raw, code in RESULT_CODES.items():
        out = F.when(c == raw, F.lit(code)) if out is None else out.when(c == raw, F.lit(code))
    return out


def concat_strict(*cols: ColumnOrName, sep: str = "") -> Column:
    """Concatenate with a separator; null when any part is null."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i and sep:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)


def concat_key(*cols_and_tokens: tuple[ColumnOrName, str]) -> Column:
    """Concatenate without separator, replacing each null part by its token."""
    return F.concat(*[F.coalesce(_col(c), F.lit(tok)) for c, tok in cols_and_tokens])


def remove_literal(c: ColumnOrName, text: str) -> Column:
    """Remove every occurrence of ``text``."""
    return F.replace(_col(c), F.lit(text), F.lit(""))


def mask_when(cond: Column, c: ColumnOrName) -> Column:
    """Null the value where ``cond`` is true; keep it where false or null."""
    return F.when(cond, F.lit(None).cast("string")).otherwise(_col(c))


def month_start_date(year: ColumnOrName, month: ColumnOrName) -> Column:
    """First day of the given year and month; null if either is null or out of range."""
    y, m = _col(year), _col(month)
    valid = y.between(1, 9999) & m.between(1, 12)
    return F.when(valid, F.make_date(y, m, F.lit(1)))


def month_of(c: ColumnOrName) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(c), "month")


def days_since(c: ColumnOrName, as_of: dt.date) -> Column:
    """Whole days from a date to ``as_of``; negative for later dates, null for null."""
    return F.datediff(F.lit(as_of), _col(c))


def not_in(c: ColumnOrName, values: Iterable) -> Column:
    """True unless the value is in ``values``; null values are kept (true)."""
    vals = [v for v in values if v is not None]
    if not vals:
        return F.lit(True)
    return ~F.coalesce(_col(c).isin(*vals), F.lit(False))


def not_matching(c: ColumnOrName, pattern: str | None) -> Column:
    """True unless the text contains a (case-sensitive) regex match; null is kept."""
    if not pattern:
        return F.lit(True)
    return ~F.coalesce(_col(c).rlike(pattern), F.lit(False))


def starts_with(c: ColumnOrName, prefix: str) -> Column:
    """Case-sensitive prefix test that is false (never null) for null input."""
    return F.coalesce(_col(c).startswith(prefix), F.lit(False))
