"""Porter stemming of token arrays as an Arrow-batched UDF.

Each Arrow batch is flattened to one string array, every distinct word in it is
stemmed once (with a bounded per-worker memo), and the stems are put back into
lists with the original offsets.  Order and repeats are kept and a null array
becomes an empty one.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from starcast.functions.porter import stem
from starcast.functions.text import TOKEN_PATTERN, default_stop_words
from starcast.session import make_importable

_MEMO: dict[str, str] = {}
_MEMO_LIMIT = 500_000
#: Bytes of UTF-8 to themselves if they may stand in a token, and the rest to a space.
_TOKEN_BYTES = bytes(b if re.fullmatch(TOKEN_PATTERN, chr(b)) else 32 for b in range(256))


def _stem_words(words: list[str]) -> list[str]:
    out = []
    for w in words:
        s = _MEMO.get(w)
        if s is None:
            s = stem(w)
            if len(_MEMO) >= _MEMO_LIMIT:
                _MEMO.clear()
            _MEMO[w] = s
        out.append(s)
    return out


def stem_token_lists(arr: pa.Array) -> pa.Array:
    """Stem every string in a list<string> Arrow array."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    lengths = pc.fill_null(pc.list_value_length(arr), 0).to_numpy(zero_copy_only=False)
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    values = pc.list_flatten(arr)
    uniq = pc.unique(values)
    stems = pa.array(_stem_words([w if w is not None else "" for w in uniq.to_pylist()]),
                     type=pa.string())
    stemmed = pc.take(stems, pc.index_in(values, value_set=uniq))
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), stemmed)


@F.arrow_udf(ArrayType(StringType()))
def _stem_udf(arr: pa.Array) -> pa.Array:
    return stem_token_lists(arr)


def stem_tokens(df: DataFrame, tokens_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` holding the Porter stem of every token of ``tokens_col``."""
    make_importable(df.sparkSession)
    return df.withColumn(out_col, _stem_udf(F.col(tokens_col)))


class _StemsByWord(dict):
    """The stem of each word met so far, and None for stop words."""

    def __init__(self, stop_words: tuple[str, ...]):
        self.stop_words = stop_words
        self.update(dict.fromkeys(stop_words))

    def __missing__(self, word: str) -> str:
        if len(self) >= _MEMO_LIMIT:
            self.clear()
            self.update(dict.fromkeys(self.stop_words))
        self[word] = found = stem(word)
        return found


_stems_by_word = lru_cache(maxsize=4)(_StemsByWord)


def stem_text_array(texts: pa.Array, stop_words: tuple[str, ...]) -> pa.Array:
    """The stems of every lower-case text's tokens without stop words; none for a null text."""
    stems = _stems_by_word(stop_words)
    tokens = ((t or "").encode().translate(_TOKEN_BYTES).decode("ascii").split() for t in texts.to_pylist())
    return pa.array([[s for w in words if (s := stems[w]) is not None] for words in tokens], pa.list_(pa.string()))


def stem_texts(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add the stems of a lower-case text, as tokenising, removing stop words and stemming give them.

    Sending whole texts to the Python workers takes much less time than tokenising
    them before and sending arrays of tokens.
    """
    make_importable(df.sparkSession)
    stop_words = default_stop_words()

    @F.arrow_udf(ArrayType(StringType()))
    def stems(texts: pa.Array) -> pa.Array:
        return stem_text_array(texts, stop_words)

    return df.withColumn(out_col, stems(F.col(text_col)))


def stem_column(tokens) -> Column:
    """Column form of :func:`stem_tokens`; call ``make_importable`` first."""
    return _stem_udf(F.col(tokens) if isinstance(tokens, str) else tokens)
