"""Normalization of category keys for comparison."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import rtrim, translate


def normalize_key(key: Column | str) -> Column:
    """Uppercase ASCII letters and trim trailing spaces to match a case-insensitive collation."""
    return translate(rtrim(key), string.ascii_lowercase, string.ascii_uppercase)
