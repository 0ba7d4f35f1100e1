"""Emails, masking of personal data, controlled vocabularies and strict conversions of text."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidebook.functions.logic import first_match

MASK = "***"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}"
MAX_FOLDER_NAME_LENGTH = 100
UNSAFE_FOLDER_CHARS_PATTERN = r"[^A-Za-z0-9_]"


def normalize_email(email: Column | str, trim: bool = False) -> Column:
    """The form in which emails are compared."""
    return F.lower(F.trim(email) if trim else email)


def email_domain(email: Column | str) -> Column:
    """The text between the first '@' and any second one; empty without an '@'."""
    return F.split_part(email, F.lit("@"), F.lit(2))


def company_domain(domain: Column, generic_domains: Sequence[str]) -> Column:
    """A lower-cased domain if it can identify a company: null when empty or open to anyone."""
    lowered = F.lower(domain)
    return F.when(~lowered.isin("", *generic_domains), lowered)


def mask_email(email: Column) -> Column:
    """Hide all but the first and last character before the '@': john@x.io becomes j***n@x.io."""
    at = F.instr(email, "@")
    kept_from = F.greatest(at - 1, F.lit(2))
    return F.when(
        at > 1,
        F.concat(F.substring(email, 1, 1), F.lit(MASK), F.substr(email, kept_from)),
    ).otherwise(email)


def mask_name(name: Column | str) -> Column:
    """Hide all but a name's initial."""
    return F.concat(F.substring(name, 1, 1), F.lit(MASK))


def listed_value(value: Column, allowed: Sequence[str]) -> Column:
    """`value` if it is exactly one of `allowed`, else null."""
    return F.when(value.isin(*allowed), value)


def overlapping_value(value: Column, allowed: Sequence[str]) -> Column:
    """The first of `allowed` that contains, or is contained in, the upper-cased value; else null."""
    upper = F.upper(value)
    return first_match(
        *(
            (upper.contains(term) | F.lit(term).contains(upper), term)
            for term in allowed
        )
    )


def convert_text(text: Column, data_type: str) -> Column:
    """Text as a value of `data_type`, null when it isn't one.

    Stricter than a cast, which reads '2025' as a date, '10:00' as a time of the current day and 'y' as true.
    """
    if data_type == "string":
        return text
    if data_type == "boolean":
        return F.when(F.lower(text).isin("true", "false"), text.try_cast(data_type))
    if data_type in ("date", "timestamp", "timestamp_ntz"):
        return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def folder_name(text: Column) -> Column:
    """Text made safe as one path element. Text that had to change gains a hash, so no two texts share a folder."""
    plain = F.substring(
        F.regexp_replace(text, UNSAFE_FOLDER_CHARS_PATTERN, "_"),
        1,
        MAX_FOLDER_NAME_LENGTH,
    )
    return F.when((plain == text) & (text != ""), text).otherwise(
        F.concat(plain, F.lit("-"), F.md5(text))
    )


def to_folder_name(text: str) -> str:
    """The `folder_name` of a name that is already at hand."""
    plain = re.sub(UNSAFE_FOLDER_CHARS_PATTERN, "_", text)[:MAX_FOLDER_NAME_LENGTH]
    return (
        text
        if text and plain == text
        else f"{plain}-{hashlib.md5(text.encode()).hexdigest()}"
    )
