"""Text expressions for cleaning and comparing names."""

import string
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGEST_LENGTH = 64


def clean_name(name: Column) -> Column:
    """Normalize ``name`` to NFC, then collapse and trim whitespace. Return null if blank."""

    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFC", text), na_action="ignore"
        )

    return F.nullif(
        _collapse_whitespace(_apply_with_ascii_fast_path(normalize_nfc, name, name)),
        F.lit(""),
    )


def normalize_name(name: Column) -> Column:
    """Lowercase ``name``, strip accents, then collapse and trim whitespace."""

    @F.pandas_udf("string")
    def lower_and_strip_accents(names: pd.Series) -> pd.Series:
        def normalize_text(text: str) -> str:
            decomposed = unicodedata.normalize("NFD", text.lower())
            return "".join(
                char for char in decomposed if unicodedata.category(char)[0] != "M"
            )

        return names.map(normalize_text, na_action="ignore")

    lowercased = F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return _collapse_whitespace(
        _apply_with_ascii_fast_path(lower_and_strip_accents, name, lowercased)
    )


def _apply_with_ascii_fast_path(
    udf: Callable[[Column], Column], text: Column, ascii_result: Column
) -> Column:
    """Apply ``udf`` to non-ASCII text and use ``ascii_result`` otherwise.

    Spark has no built-in Unicode normalization, but only non-ASCII text needs the Python UDF.
    """
    return F.coalesce(
        udf(F.when(F.octet_length(text) > F.length(text), text)), ascii_result
    )


def _collapse_whitespace(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def edit_zones(text: Column) -> Column:
    """Return an array of four edit zones: an insertion or substitution in either half of ``text``.

    Each zone holds the edit type (``replaced``: 1 for substitution, 0 for insertion), the range of
    edit offsets (``first`` to ``last``) and a hash of the unchanged half (``intact``). Strings at
    edit distance 1 share this hash for the zones that contain the edit.
    """
    zones = []
    for is_substitution in (0, 1):
        length = F.length(text) + 1 - is_substitution
        midpoint = F.shiftright(length, 1)
        for first_offset, last_offset, unchanged_half in (
            (F.lit(0), midpoint - 1, F.right(text, length - midpoint)),
            (midpoint, length - 1, F.left(text, midpoint)),
        ):
            zones.append(
                F.struct(
                    F.lit(is_substitution).alias("replaced"),
                    first_offset.alias("first"),
                    last_offset.alias("last"),
                    F.xxhash64(length, first_offset, last_offset, unchanged_half).alias(
                        "intact"
                    ),
                )
            )
    return F.array(zones)


def wildcard_key(text: Column, offset: Column, n_replaced: Column) -> Column:
    """Build a join key with a wildcard replacing ``n_replaced`` (0 or 1) characters at ``offset``.

    Two distinct strings share a key if and only if their edit distance is 1. Long keys are hashed
    with SHA-256, so the total size of a string's keys is linear in its length.
    """
    suffix = F.right(text, F.length(text) - offset - n_replaced)
    key = F.concat_ws(":", offset, F.left(text, offset), suffix)
    return F.when(F.octet_length(key) > _DIGEST_LENGTH, F.sha2(key, 256)).otherwise(key)
