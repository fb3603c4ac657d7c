"""Month keys and date tests over date *text*.

Dates arrive as text in several layouts, so every function here validates the characters it
reads and yields NULL rather than failing when they do not match.  The month key is always
the six-character, zero-padded ``yyyyMM``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM with a real month number; only these seven characters are read.
_ISO_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])$"
# Exact shapes checked before the strict date parse, which alone would accept short years.
_US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key_iso(date_text: Column | str) -> Column:
    """``'yyyyMM'`` when the first seven characters read ``yyyy-MM`` (month 01-12), else NULL.

    Only the year and month are read, so ``'2019-02-30 10:00:00'`` gives ``'201902'`` while a
    leading space, another layout, an empty text or NULL give NULL.
    """
    head = F.substring(_col(date_text), 1, 7)
    return F.when(head.rlike(_ISO_MONTH), F.concat(F.substring(head, 1, 4), F.substring(head, 6, 2)))


def month_number_iso(date_text: Column | str) -> Column:
    """The ISO month key as an integer ``yyyyMM`` (NULL where the key is NULL)."""
    return month_key_iso(date_text).cast("int")


def month_key_us(date_text: Column | str) -> Column:
    """``'yyyyMM'`` when the first ten characters form a real date ``MM/dd/yyyy``, else NULL.

    ``'01/05/2020 09:00:00 AM'`` gives ``'202001'``; impossible dates such as ``02/30/2020``,
    year-first text and short fields give NULL.
    """
    head = F.substring(_col(date_text), 1, 10)
    real = head.rlike(_US_DATE) & F.try_to_date(head, "MM/dd/yyyy").isNotNull()
    return F.when(real, F.concat(F.substring(head, 7, 4), F.substring(head, 1, 2)))


def iso_date(date_text: Column | str) -> Column:
    """The date when the first ten characters form a real ``yyyy-MM-dd`` date, else NULL."""
    head = F.substring(_col(date_text), 1, 10)
    return F.when(head.rlike(_ISO_DATE), F.try_to_date(head, "yyyy-MM-dd"))


def is_iso_date_on_or_after(date_text: Column | str, since: str) -> Column:
    """True when the first ten characters form a real ``yyyy-MM-dd`` date on or after ``since``.

    NULL, empty and other-layout texts give false, never NULL, so the result can drive a filter
    or a semi/anti join without three-valued surprises.
    """
    return F.coalesce(iso_date(date_text) >= F.to_date(F.lit(since)), F.lit(False))
