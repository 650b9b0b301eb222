"""Multi-valued text fields: category lists and friend lists."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_categories(c: Column, sep: str = ";") -> Column:
    """Categories of a listing split on ``sep``, untrimmed, repeats kept; null gives null."""
    return F.split(c, re.escape(sep), -1)


def is_restaurant(categories: Column, needle: str = "restaurant") -> Column:
    """Substring test on the whole category string, ignoring case; null never matches."""
    return F.coalesce(F.lower(categories).contains(needle.lower()), F.lit(False))


def parse_friends(c: Column) -> Column:
    """Friend ids split on comma-space with repeats removed; exactly `None` means none."""
    return F.when(c == "None", F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.split(c, ", ", -1)))


def remove_friend(friends: Column, friend_id: Column) -> Column:
    """The friend list without one id."""
    return F.array_remove(friends, friend_id)
