"""Event feeds for outside analysts: contacts can be told apart but not identified."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.sources.schemas import EVENT_COLUMNS
from mailpulse.sources.tables import tag_feeds


def contact_token(secret: str, user_id: str = "user_id") -> Column:
    """``user_id`` encrypted under ``secret``, as 32 hex digits; NULL stays NULL.

    An id fills one cipher block, so equal ids have equal tokens and different
    ids always have different ones, which a hash could not promise. Without the
    secret nobody can compute a token, so trying all ids leads nowhere. The
    cipher key stands in the query plan: keep plans and event logs as private
    as the secret.
    """
    key = F.lit(bytearray(hashlib.sha256(secret.encode()).digest()))
    block = F.unhex(F.lpad(F.hex(user_id), 16, "0"))
    return F.lower(F.hex(F.aes_encrypt(block, key, F.lit("ECB"), F.lit("PKCS"))))


def pseudonymized_feeds(feeds: dict[str, DataFrame], secret: str) -> DataFrame:
    """All rows of the feeds with a ``contact_token`` in place of the contact's id and name."""
    kept = [c for c in EVENT_COLUMNS if c not in ("user_id", "user_name")]
    return tag_feeds(feeds, contact_token(secret).alias("contact_token"), *kept)
