"""Contact normalisation: phones, emails and names in one comparable form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A shared placeholder number typed for buyers who gave none; it links unrelated people, so it is never a key.
BLOCKED_PHONES = ("01700000000",)


def phone_digits(c: Column) -> Column:
    """Digits only; ten digits starting with 1 get a leading 0; empty becomes null."""
    d = F.regexp_replace(F.coalesce(c, F.lit("")), r"\D", "")
    d = F.when((F.length(d) == 10) & d.startswith("1"), F.concat(F.lit("0"), d)).otherwise(d)
    return F.when(d == "", F.lit(None)).otherwise(d)


def phone_crm(c: Column) -> Column:
    """The last 11 digits of the normalised phone (the national number), or all of them when shorter."""
    d = phone_digits(c)
    return F.when(F.length(d) >= 11, F.substring(d, -11, 11)).otherwise(d)


def clean_email(c: Column) -> Column:
    e = F.lower(F.trim(c))
    return F.when(e == "", F.lit(None)).otherwise(e)


def clean_name(c: Column) -> Column:
    """White space collapsed and trimmed; each word capitalised, the rest lower case."""
    n = F.trim(F.regexp_replace(F.coalesce(c, F.lit("")), r"\s+", " "))
    return F.when(n == "", F.lit(None)).otherwise(F.initcap(F.lower(n)))


def usable_phone(p: Column) -> Column:
    """Null for a missing or blocked phone."""
    return F.when(~p.isin(*BLOCKED_PHONES), p)


def short_md5(c: Column, n: int = 12) -> Column:
    return F.substring(F.md5(c), 1, n)
