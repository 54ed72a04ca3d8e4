"""Helpers shared by the corpus operators: intermediate tables and byte-level word splitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import run_folder

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Byte translation for alphanumeric words: A-Z become a-z, every other ASCII byte that is
#: neither a digit nor a letter becomes a space.  Bytes of non-ASCII characters are kept.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256))


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps then start from the files, whichever executors are lost, and every reader sees
    the same rows.  The folder can be deleted once the job's result has been stored.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def columns(df: DataFrame, *without: str) -> list[Column]:
    """The columns of ``df`` in order, whatever characters their names hold."""
    return [F.col(f"`{c}`") for c in df.columns if c not in without]


def ascii_lower(c: Column) -> Column:
    """Lower-case A-Z alone; other capitals stay."""
    return F.when(F.length(c) == F.octet_length(c), F.lower(c)).otherwise(
        F.translate(c, _UPPER, _LOWER))


def alnum_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters, as UTF-8."""
    return text.translate(WORD_BYTES).split()


def utf8(c: Column) -> Column:
    """A text column as UTF-8 bytes, NULL as empty: what the Arrow functions here take."""
    return F.coalesce(c.cast("string").cast("binary"), F.lit(b""))
