"""Encrypt string columns with AES-256 in GCM mode.

Each value uses a random nonce, so identical plaintexts produce different ciphertexts. GCM is authenticated,
so a wrong secret is detected instead of producing garbled text. Nulls are preserved.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    coalesce,
    col,
    isnull,
    lit,
    raise_error,
    try_aes_decrypt,
    when,
)

from tablecare.errors import ConfigurationError, VerificationError
from tablecare.sources.stored import StoredTable
from tablecare.sources.working import inline_rows

_KEY_BYTES = 32

# The salt is not secret. It only distinguishes this key from others derived from the same passphrase.
_DEFAULT_SALT = "tablecare column encryption"


@dataclass(frozen=True)
class Secret:
    """An encryption key that is hidden from ``repr`` and query plans to keep it out of logs."""

    key: bytes = field(repr=False)

    @classmethod
    def from_passphrase(cls, passphrase: str, salt: str = _DEFAULT_SALT) -> Secret:
        """Derive a key with scrypt, once per job. Decryption requires the same passphrase and salt."""
        if not passphrase:
            raise ValueError("the passphrase is empty")
        return cls(
            hashlib.scrypt(
                passphrase.encode(),
                salt=salt.encode(),
                n=2**14,
                r=8,
                p=5,
                dklen=_KEY_BYTES,
            )
        )

    @classmethod
    def generate(cls) -> Secret:
        """Generate a random key."""
        return cls(secrets.token_bytes(_KEY_BYTES))

    def column(self, spark: SparkSession) -> Column:
        """Return the key as a scalar subquery, because query plans print literals but not row data."""
        return inline_rows(spark, [(self.key,)], "key BINARY").scalar()


def resolve_secret(secret: Secret | None, output_dir: str | None) -> Secret:
    """Return the given secret. A dry run (no output directory) may omit it and gets an ephemeral one."""
    if secret is None and output_dir is not None:
        raise ConfigurationError(
            "a secret is needed, or nobody could ever decrypt the output"
        )
    return secret or Secret.generate()


def encrypted_name(column: str) -> str:
    """Return the name of the ciphertext column for ``column``."""
    return f"{column}_encrypted"


def encrypt_column(
    df: DataFrame, column: str, secret: Secret, *, keep_plain: bool = True
) -> DataFrame:
    """Add ``<column>_encrypted`` and drop the plaintext column unless ``keep_plain`` is set."""
    encrypted = df.withColumn(
        encrypted_name(column), aes_encrypt(column, secret.column(df.sparkSession))
    )
    return encrypted if keep_plain else encrypted.drop(column)


def decrypt_column(
    df: DataFrame,
    column: str,
    secret: Secret,
    *,
    into: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Decrypt ``<column>_encrypted`` into the column named by ``into``, which defaults to ``column``.

    A value encrypted with a different secret fails the job if ``strict`` is set, and otherwise yields null.
    """
    decrypt = aes_decrypt if strict else try_aes_decrypt
    plaintext = decrypt(encrypted_name(column), secret.column(df.sparkSession)).cast(
        "string"
    )
    return df.withColumn(into or column, plaintext)


def try_decrypt(df: DataFrame, column: str, secret: Secret) -> DataFrame:
    """Decrypt values where possible and add an ``outcome`` of 'ok', 'wrong_secret' or 'no_value'."""
    ciphertext = encrypted_name(column)
    outcome = (
        when(isnull(ciphertext), "no_value")
        .when(isnull(column), "wrong_secret")
        .otherwise("ok")
    )
    return decrypt_column(df, column, secret, strict=False).withColumn(
        "outcome", outcome
    )


def require_round_trip(df: DataFrame, column: str, secret: Secret) -> None:
    """Raise ``VerificationError`` if any ciphertext does not decrypt to the plaintext in the same row."""
    decrypted = decrypt_column(df, column, secret, into="_decrypted", strict=False)
    mismatch_count = decrypted.filter(
        ~col(column).eqNullSafe(col("_decrypted"))
    ).count()
    if mismatch_count:
        raise VerificationError(
            f"{mismatch_count} value(s) of {encrypted_name(column)} do not decrypt to their {column}"
        )


def rotate_secret(
    table: StoredTable,
    column: str,
    secrets_by_version: Mapping[int, Secret],
    *,
    keep_plain: bool = False,
) -> DataFrame:
    """Re-encrypt a stored table's ciphertexts with the latest secret version and return the table.

    ``secret_version`` identifies each value's secret; if the column is missing, the oldest version is assumed.
    Values already on the latest version are unchanged, so an interrupted rotation is safe to rerun. Re-encrypted
    values are flagged as ``rotated``. Decrypted text exists only within the expression, and a value that cannot be
    decrypted fails the write. Any existing plaintext ``column`` is dropped unless ``keep_plain`` is set.
    """
    df = table.read() if keep_plain else table.read().drop(column)
    if "secret_version" not in df.columns:
        df = df.withColumn("secret_version", lit(min(secrets_by_version)))
    latest_version = max(secrets_by_version)
    keys = {
        version: secret.column(table.spark)
        for version, secret in secrets_by_version.items()
    }
    ciphertext = col(encrypted_name(column))
    version = col("secret_version")
    decryption_key = coalesce(
        *[when(version == key_version, key) for key_version, key in keys.items()],
        raise_error("a value has a secret_version for which no secret was given"),
    )
    is_stale = ciphertext.isNotNull() & ~version.eqNullSafe(latest_version)
    reencrypted = when(
        is_stale,
        aes_encrypt(aes_decrypt(ciphertext, decryption_key), keys[latest_version]),
    ).otherwise(ciphertext)
    updates = {
        encrypted_name(column): reencrypted,
        "secret_version": when(ciphertext.isNotNull(), latest_version),
        "rotated": is_stale,
    }
    return table.replace(df.withColumns(updates))
