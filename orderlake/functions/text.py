"""Text keys used to match and group customer accounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first="first_name", last="last_name") -> Column:
    """First name, one space, last name, exactly as stored; NULL if either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def email_key(c="email") -> Column:
    """An email address with surrounding white space removed, in lower case."""
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def name_key(first="first_name", last="last_name") -> Column:
    """Full name trimmed of surrounding white space and lower-cased; NULL if a part is NULL."""
    return F.lower(F.regexp_replace(full_name(first, last), r"^\s+|\s+$", ""))
