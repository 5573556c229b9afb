"""Digest expressions: SHA-256 as lowercase hex, over UTF-8 text or bytes."""

from pyspark.sql import Column, functions as F


def sha256_hex(col) -> Column:
    """Lowercase hex SHA-256 of a string's UTF-8 bytes, or of binary content."""
    return F.sha2(col, 256)


def pin_digest(user_id, pin) -> Column:
    """Digest a PIN is stored under: SHA-256 of the text ``<user id>:<pin>``."""
    return F.sha2(F.concat(F.col(user_id).cast("string") if isinstance(user_id, str)
                           else user_id.cast("string"), F.lit(":"),
                           F.col(pin) if isinstance(pin, str) else pin), 256)
