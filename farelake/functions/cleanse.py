"""Cleansing rules applied row by row on the way from bronze to silver."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment method and statuses that make a payment "online"; everything else is offline.
ONLINE_METHOD = "Card"
ONLINE_STATUSES = {"Success": "online-success", "Failed": "online-failed", "Pending": "online-pending"}
OFFLINE = "offline"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_domain(email: Column | str) -> Column:
    """Second ``@``-separated piece of an email, case and spaces kept.

    ``a@b@c`` gives ``b``, ``a@`` gives ``''``; no ``@`` or NULL gives NULL.
    """
    return F.get(F.split(_col(email), "@"), 1)


def phone_digits(phone: Column | str) -> Column:
    """Keep only the ASCII digits 0-9, in order; ``n/a`` gives ``''``, NULL stays NULL."""
    return F.regexp_replace(_col(phone), "[^0-9]", "")


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space, NULL parts skipped; two NULLs give ``''``."""
    return F.concat_ws(" ", _col(first), _col(last))


def online_payment_status(method: Column | str, status: Column | str) -> Column:
    """``online-<status>`` for a ``Card`` payment that succeeded, failed or is pending.

    Matching is exact: other case, padding, other values and NULLs are all ``offline``.
    """
    m, s = _col(method), _col(status)
    out = None
    for raw, label in ONLINE_STATUSES.items():
        cond = (m == ONLINE_METHOD) & (s == raw)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(OFFLINE)


def upper_text(text: Column | str) -> Column:
    """Upper case by full Unicode rules (``ß`` gives ``SS``); NULL stays NULL."""
    return F.upper(_col(text))


def label_key(text: Column | str, case: str = "upper") -> Column:
    """Grouping form of free text: surrounding spaces trimmed, then upper- or lower-cased."""
    trimmed = F.trim(_col(text))
    return F.upper(trimmed) if case == "upper" else F.lower(trimmed)
