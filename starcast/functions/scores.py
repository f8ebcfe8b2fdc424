"""Parsing star ratings out of raw text: delivered scores and model answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A delivered score is an optional sign, ASCII digits and an optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
INTEGER_PART_PATTERN = r"^([+-]?[0-9]+)"
# Classifier labels such as '3 stars' or 'LABEL_3': the first ASCII digit.
CLASSIFIER_DIGIT_PATTERN = r"[0-9]"
# Generator answers: the first digit 1-5 not touching a letter, digit or underscore.
GENERATOR_RATING_PATTERN = r"(?<![A-Za-z0-9_])([1-5])(?![A-Za-z0-9_])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_score(c) -> Column:
    """Raw score text to int: integer part of a plain number, else null.

    Outer spaces are ignored, a fraction is truncated toward zero, and a value
    that does not fit 32 bits is null.  Never raises, also under ANSI mode.
    """
    t = F.trim(_col(c))
    whole = F.regexp_extract(t, INTEGER_PART_PATTERN, 1)
    return F.when(t.rlike(NUMBER_PATTERN), whole.try_cast("int"))


def star_label(c) -> Column:
    """``cast_score`` restricted to the star range 1-5; anything else is null."""
    s = cast_score(c)
    return F.when(s.between(1, 5), s)


def parse_classifier_label(c) -> Column:
    """First ASCII digit of a classifier label, with no range check."""
    d = F.regexp_extract(_col(c), CLASSIFIER_DIGIT_PATTERN, 0)
    return F.when(d != "", d.cast("int"))


def parse_generator_answer(c) -> Column:
    """First standalone digit 1-5 in a generator's free text, else null."""
    d = F.regexp_extract(_col(c), GENERATOR_RATING_PATTERN, 1)
    return F.when(d != "", d.cast("int"))


def parse_rating(c, mode: str) -> Column:
    if mode == "classifier":
        return parse_classifier_label(c)
    if mode == "generator":
        return parse_generator_answer(c)
    raise ValueError(f"unknown model mode {mode!r}")
