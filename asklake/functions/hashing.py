"""Hash expressions for deterministic salting and keyed password hashing."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# SHA-256 block size and the HMAC pad bytes (RFC 2104).
BLOCK_BYTES = 64
INNER_PAD = 0x36
OUTER_PAD = 0x5C


def lane(columns: list[Column | str], num_salts: Column | int) -> Column:
    """Return a deterministic salt in ``[0, num_salts)``, so rows keep their salt on task retry."""
    return F.pmod(F.xxhash64(*columns), num_salts).cast("int")


def hmac_sha256(message: Column, key: str) -> Column:
    """Compute the lowercase hex HMAC-SHA256 of a message in the JVM. Null input returns null."""
    key_bytes = key.encode()
    if len(key_bytes) > BLOCK_BYTES:
        key_bytes = hashlib.sha256(key_bytes).digest()
    padded_key = key_bytes.ljust(BLOCK_BYTES, b"\0")

    def keyed_digest(pad: int, payload: Column) -> Column:
        return F.sha2(
            F.concat(F.lit(bytes(byte ^ pad for byte in padded_key)), payload), 256
        )

    return keyed_digest(
        OUTER_PAD, F.unhex(keyed_digest(INNER_PAD, message.cast("binary")))
    )
