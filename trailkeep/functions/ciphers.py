"""Column-level encryption with AES-128 in GCM mode.

Each stored value consists of a fresh 12-byte nonce, the ciphertext and a 16-byte tag; nulls are
preserved. Column metadata records the plaintext type and a key check value, so decryption needs
only the table and the key, and writes with the wrong key can be rejected before they corrupt data.
"""

import hmac
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailkeep.errors import KeyMismatchError

KEY_BYTES = 16
KEY_VERSION = "key_version"

_PLAIN_TYPE = "plain_type"
_KEY_CHECK = "key_check"


@dataclass(frozen=True)
class DataKey:
    """A caller-supplied key. Only its ``version`` and check value are ever printed or stored."""

    secret: bytes = field(repr=False)
    version: int = 1

    def __post_init__(self) -> None:
        if not isinstance(self.secret, bytes) or len(self.secret) != KEY_BYTES:
            raise ValueError(f"a data key must be exactly {KEY_BYTES} bytes")

    @property
    def check_value(self) -> str:
        """A one-way digest that identifies this key and version."""
        return hmac.digest(self.secret, b"version %d" % self.version, "sha256")[
            :8
        ].hex()

    def as_column(self, spark: SparkSession) -> Column:
        """Return the key as a scalar subquery; a literal would leak into query plans and logs."""
        return spark.createDataFrame(pa.table({"key": [self.secret]})).scalar()


def get_encrypted_columns(schema: StructType) -> dict[str, str]:
    """Return a mapping of encrypted column names to their plaintext types."""
    return {
        f.name: f.metadata[_PLAIN_TYPE] for f in schema if _PLAIN_TYPE in f.metadata
    }


def validate_key(schema: StructType, key: DataKey | None) -> None:
    """Raise ``KeyMismatchError`` unless ``key`` is the table's key (``None`` if unencrypted)."""
    expected = {
        schema[name].metadata.get(_KEY_CHECK) for name in get_encrypted_columns(schema)
    }
    if expected and key is None:
        raise KeyMismatchError(
            f"columns {list(get_encrypted_columns(schema))} are encrypted; give their key"
        )
    if key is not None and expected != {key.check_value}:
        raise KeyMismatchError(
            f"the table is not encrypted with the key given as version {key.version}"
        )


def encrypted(value: Column, plain_type: str, secret: Column) -> Column:
    """Encrypt a value's UTF-8 string representation, or its raw bytes if it is binary."""
    plaintext = value if plain_type == "binary" else value.cast("string")
    return F.aes_encrypt(plaintext.cast("binary"), secret, F.lit("GCM"))


def encrypt_columns(df: DataFrame, columns: Collection[str], key: DataKey) -> DataFrame:
    """Replace the given columns with their encrypted values."""
    types = dict(df.dtypes)
    secret = key.as_column(df.sparkSession)
    for name in columns:
        # Nested types and zoned timestamps do not round-trip through a string cast.
        if name not in types or "<" in types[name] or types[name] == "timestamp":
            raise ValueError(
                f"{name!r} is not a column of a type that can be encrypted"
            )
        if name in get_encrypted_columns(df.schema):
            raise ValueError(f"{name!r} is encrypted already")

    def encrypt_column(name: str) -> Column:
        metadata = {_PLAIN_TYPE: types[name], _KEY_CHECK: key.check_value}
        return encrypted(F.col(name), types[name], secret).alias(
            name, metadata=metadata
        )

    return df.select(
        *(encrypt_column(name) if name in columns else name for name in df.columns)
    )


def encrypt_to_match(
    df: DataFrame, target_schema: StructType, key: DataKey | None
) -> DataFrame:
    """Validate the key, then cast and encrypt the columns that the target schema encrypts."""
    validate_key(target_schema, key)
    if key is None:
        return df
    plain_types = get_encrypted_columns(target_schema)
    cast_df = df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in plain_types.items()}
    )
    return encrypt_columns(cast_df, plain_types, key)


def encrypt_with_version(
    df: DataFrame, columns: Sequence[str], key: DataKey
) -> DataFrame:
    """Encrypt the given columns and add a ``key_version`` column identifying the key used."""
    return encrypt_columns(df, columns, key).withColumn(KEY_VERSION, F.lit(key.version))


def decrypt_columns(df: DataFrame, key: DataKey) -> DataFrame:
    """Decrypt all encrypted columns and restore their original types.

    An incorrect key or a tampered value fails the job.
    """
    return _decrypt(df, key.as_column(df.sparkSession))


def decrypt_by_version(df: DataFrame, keys: Collection[DataKey]) -> DataFrame:
    """Decrypt each row with the key matching its ``key_version``, e.g. during key rotation."""
    version = F.col(KEY_VERSION)
    key_cases = (
        F.when(version == key.version, key.as_column(df.sparkSession)) for key in keys
    )
    missing_key_error = F.raise_error(
        F.format_string("no key of version %s was given", version)
    )
    return _decrypt(df, F.coalesce(*key_cases, missing_key_error))


def _decrypt(df: DataFrame, secret: Column) -> DataFrame:
    decrypted = {}
    for name, dtype in get_encrypted_columns(df.schema).items():
        plaintext = F.aes_decrypt(F.col(name), secret, F.lit("GCM"))
        decrypted[name] = (
            plaintext if dtype == "binary" else plaintext.cast("string").cast(dtype)
        )
    if not decrypted:
        raise ValueError("the table has no encrypted column")
    return df.withColumns(decrypted)
