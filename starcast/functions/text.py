"""Text normalisation as JVM-side column expressions."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word tokens: maximal runs of ASCII letters, digits and underscore in lower-cased text.
TOKEN_PATTERN = "[a-z0-9_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Drop leading and trailing U+0020 spaces only; tabs and line breaks stay."""
    return F.trim(_col(c))


def lowercase(c) -> Column:
    """Unicode default (locale-independent) lower-casing."""
    return F.lower(_col(c))


def tokenize(c, pattern: str = TOKEN_PATTERN) -> Column:
    """Lower-case, then every maximal match of ``pattern`` in order.

    Null, empty or blank text gives an empty array rather than null.
    """
    tokens = F.regexp_extract_all(F.lower(_col(c)), F.lit(pattern), 0)
    return F.coalesce(tokens, F.array().cast("array<string>"))


@lru_cache(maxsize=4)
def default_stop_words(language: str = "english") -> tuple[str, ...]:
    """The default stop-word list of Spark's feature library (181 English words)."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def remove_stop_words(tokens, words=None) -> Column:
    """Drop stop words (case-insensitive), keeping order and repeats of the rest.

    The word list becomes a hash-set lookup (``InSet``) inside generated code.
    """
    stop = list(words) if words is not None else list(default_stop_words())
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(stop))


def combine_text_columns(columns: list[str]) -> Column:
    """One labelled string: per column its name, ':', LF, value ('' if null), LF LF."""
    parts = []
    for name in columns:
        parts += [F.lit(f"{name}:\n"), F.coalesce(F.col(name), F.lit("")), F.lit("\n\n")]
    return F.concat(*parts)


# The rating prompt for a generator model, in two halves around the review text.
PROMPT_PREFIX = (
    "You rate product reviews for an online food shop.\n"
    "Read the customer review and decide how satisfied the customer is, on this scale:\n"
    "1 = very negative\n"
    "2 = negative\n"
    "3 = neutral\n"
    "4 = positive\n"
    "5 = very positive\n"
    "Answer with one digit only, from 1 to 5, and nothing else.\n"
    'Review:\n"""\n'
)
PROMPT_SUFFIX = '\n"""\nRating:'


def build_prompt(text, max_chars: int = 2000, prefix: str = PROMPT_PREFIX,
                 suffix: str = PROMPT_SUFFIX) -> Column:
    """Wrap review text in the rating prompt.

    The review is cut to its first ``max_chars`` characters before it is
    wrapped, so a long review never pushes the closing cue out of the model's
    input window.
    """
    body = F.substring(_col(text), 1, max_chars)
    return F.concat(F.lit(prefix), body, F.lit(suffix))
