"""Recoding of free-text categories and yes/no tokens into canonical values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskspark.functions.clinical import CATEGORY_VOCABULARIES
from riskspark.functions.core import strip_text

# Tokens read as 1 and as 0 in uploaded yes/no columns (after trimming and
# lower-casing); anything else is 1 when it is a plain number >= 0.5.
TRUE_TOKENS = ("1", "yes", "y", "true", "是", "有", "阳性", "是的", "高")
FALSE_TOKENS = ("0", "no", "n", "false", "否", "无", "阴性", "不是", "低")

PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def canonical_category(c: Column, vocabulary: dict) -> Column:
    """Trim and lower-case, then map each known spelling to its canonical
    value; unknown spellings and missing values give NULL."""
    key = F.lower(strip_text(c))
    out = None
    for canonical, spellings in vocabulary.items():
        cond = key.isin(*spellings)
        out = F.when(cond, F.lit(canonical)) if out is None else out.when(cond, F.lit(canonical))
    return out.otherwise(F.lit(None).cast("string"))


def canonical_sex(c: Column) -> Column:
    return canonical_category(c, CATEGORY_VOCABULARIES["sex"])


def canonical_admission(c: Column) -> Column:
    return canonical_category(c, CATEGORY_VOCABULARIES["admission_type"])


def canonical_for(column: str, c: Column) -> Column:
    return canonical_category(c, CATEGORY_VOCABULARIES[column])


def plain_number(c: Column) -> Column:
    """A plain decimal number after trimming, else NULL.  ``try_cast`` alone
    would accept forms such as '1d' or 'NaN'."""
    s = strip_text(c)
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def binary_flag(c: Column) -> Column:
    """Yes/no token to 0/1: known tokens first, then a number >= 0.5 is 1;
    missing and junk give 0."""
    key = F.lower(strip_text(c))
    num = plain_number(c)
    return (F.when(key.isin(*TRUE_TOKENS), F.lit(1))
            .when(key.isin(*FALSE_TOKENS), F.lit(0))
            .when(num >= 0.5, F.lit(1))
            .otherwise(F.lit(0)))
