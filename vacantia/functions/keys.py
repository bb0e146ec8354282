"""Compact hash keys derived from column contents."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*columns: Column | str) -> Column:
    """Hash column names and values with SHA-256, truncated to 128 bits. Null differs from ''.

    The hash replaces long strings in shuffles. Unlike a generated row ID, it is deterministic
    across task retries; unlike a 64-bit hash, its collision risk is negligible even on huge tables.
    """
    row_json = F.to_json(F.struct(*columns), {"timeZone": "UTC"})
    return F.unhex(F.substring(F.sha2(row_json, 256), 1, 32))
