"""Expressions about commit authors and commit messages.

Everything here is a built-in Spark expression except :func:`nfc`, which needs
Unicode normalisation that Spark SQL lacks; it is an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.functions.calendar import as_col

#: Conventional-commit types recognised in a message's first line.
CONVENTIONAL_TYPES = (
    "feat", "fix", "docs", "chore", "refactor", "test", "ci", "perf", "build", "style", "revert",
)


def normalized_email(email: Column | str) -> Column:
    """Email trimmed of surrounding white space and lower-cased."""
    return F.lower(F.trim(as_col(email)))


def author_key(author_id: Column | str, email: Column | str) -> Column:
    """``id:<n>`` for a linked account, else ``email:<normalised email>``, else null."""
    aid = as_col(author_id)
    em = normalized_email(email)
    return (
        F.when(aid.isNotNull(), F.concat(F.lit("id:"), aid.cast("string")))
        .when(em.isNotNull(), F.concat(F.lit("email:"), em))
    )


def is_bot_commit(author_type: Column | str, author_is_null: Column, name: Column | str) -> Column:
    """A bot commit: a linked account of type Bot, or no account and a name ending in [bot]."""
    typed_bot = F.coalesce(as_col(author_type) == F.lit("Bot"), F.lit(False))
    named_bot = author_is_null & F.coalesce(
        F.lower(F.trim(as_col(name))).endswith("[bot]"), F.lit(False)
    )
    return typed_bot | named_bot


def first_line(message: Column | str) -> Column:
    """The message's first line with leading white space removed."""
    line = F.substring_index(as_col(message), "\n", 1)
    return F.regexp_replace(line, r"^\s+", "")


def conventional_type(message: Column | str) -> Column:
    """merge, one of :data:`CONVENTIONAL_TYPES`, or other."""
    line = first_line(message)
    word = F.lower(F.regexp_extract(line, r"^([A-Za-z]+)(\([^)]*\))?!?:", 1))
    known = F.array(*[F.lit(t) for t in CONVENTIONAL_TYPES])
    return (
        F.when(line.startswith("Merge "), F.lit("merge"))
        .when(F.array_contains(known, word), word)
        .otherwise(F.lit("other"))
    )


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC normal form of each text (null stays null)."""
    return texts.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)
