"""Column expressions shared by the operators that are made of built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once for each row, however often it is used.

    Inside a lambda Spark would work a plain expression out again for every element.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.filter(F.split(text, WHITE_SPACE), lambda word: word != "")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of the text are among the given ones."""
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))
