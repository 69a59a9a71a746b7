"""Spark entry points for the Porter2 stemmer.

The stemmer is applied with Arrow-batched pandas UDFs straight on the token lists,
partition by partition, so stemming needs no shuffle: a per-process memo keeps each distinct token's stem,
which makes the cost proportional to the distinct tokens a worker sees.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from affinity.functions import porter2
from affinity.functions.porter2 import stem

# The UDFs and the stemmer travel to the Python workers by value, so executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(porter2)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MEMO: dict[str, str] = {}
_MEMO_LIMIT = 500_000


def _stem_cached(token: str) -> str:
    out = _MEMO.get(token)
    if out is None:
        out = stem(token)
        if len(_MEMO) >= _MEMO_LIMIT:
            _MEMO.clear()
        _MEMO[token] = out
    return out


@F.pandas_udf(ArrayType(StringType()))
def _stem_lists(lists: pd.Series) -> pd.Series:
    return lists.map(
        lambda tokens: None if tokens is None
        else [None if t is None else _stem_cached(t) for t in tokens]
    )


@F.pandas_udf(StringType())
def _stem_strings(tokens: pd.Series) -> pd.Series:
    return tokens.map(lambda t: None if t is None else _stem_cached(t))


def stem_tokens(tokens: Column) -> Column:
    """Porter2 stem of each element of a string list (each element is one word)."""
    return _stem_lists(tokens)


def stem_token(token: Column) -> Column:
    """Porter2 stem of a string column (the whole string is one word)."""
    return _stem_strings(token)
