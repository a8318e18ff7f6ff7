"""Word expressions shared by the corpus operators that run on built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def split_words(text: Column) -> Column:
    """Words between ASCII white space; an empty array for null and for texts without a word."""
    inner = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(inner) > 0, F.split(inner, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def count_words(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")
