"""Exports of stored tables for readers who may not see card numbers."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of a SHA-256 block, to which the secret of a keyed hash is padded.
BLOCK = 64
#: Tokens are written with letters only, so that no card number can be part of one.
HEX, LETTERS = "0123456789abcdef", "ghijklmnopabcdef"


def card_token(card: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a card number under ``secret``, as 64 letters; NULL stays NULL.

    Nobody without the secret can find a token by hashing all card numbers.
    """
    if not secret:
        raise ValueError("a secret is needed, or anyone could compute the tokens")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    inner_pad, outer_pad = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    inner = F.unhex(F.sha2(F.concat(inner_pad, card.cast("binary")), 256))
    return F.translate(F.sha2(F.concat(outer_pad, inner), 256), HEX, LETTERS)


def pseudonymized(curated: DataFrame, secret: str) -> DataFrame:
    """Curated transactions with card tokens instead of card numbers, and without names.

    Equal cards have equal tokens in every export made with the same secret, so
    exports can be joined.  Of the birth date only the year is left.
    """
    return curated.select(
        card_token(F.col("cc_num"), secret).alias("card_token"), "trans_date_trans_time", "category",
        "amt", "gender", F.year("dob").alias("birth_year"), "anomes")
