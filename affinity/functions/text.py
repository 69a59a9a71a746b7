"""Text and token-list column functions, all JVM-side expressions.

Patterns are Java regular expressions.  White space follows Python's notion
(Unicode white space plus the four ASCII separators 0x1c-0x1f), and
"punctuation" is the ASCII punctuation set, as the text cleaning defines them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from affinity.functions.stopwords import ENGLISH_STOP_WORDS

WHITESPACE = r"(?U)[\s\x1c-\x1f]"
WORD = r"(?U)([^\s\x1c-\x1f]+)"
# ASCII punctuation at either end of a word (no (?U): \p{Punct} stays ASCII).
EDGE_PUNCTUATION = r"^\p{Punct}+|\p{Punct}+$"
# A term: a maximal run of two or more Unicode letters, digits or underscores.
TERM = r"([\p{L}\p{N}_]{2,})"


def empty_strings() -> Column:
    """An empty array<string> literal."""
    return F.array().cast("array<string>")


def merge_text(first: Column, second: Column) -> Column:
    """first, one space, second; a NULL part counts as empty text."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(second, F.lit("")))


def split_words(text: Column) -> Column:
    """Split on runs of white space; edge white space makes no empty piece."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), 1), empty_strings())


def strip_punctuation(words: Column) -> Column:
    """Strip ASCII punctuation from both ends of each word; '' stays as ''."""
    return F.transform(words, lambda w: F.regexp_replace(w, EDGE_PUNCTUATION, ""))


def squash_whitespace(value: Column) -> Column:
    """Remove all white space inside a string."""
    return F.regexp_replace(value, WHITESPACE + "+", "")


def squash_names(names: Column) -> Column:
    """Remove all white space inside each name of a list."""
    return F.transform(names, squash_whitespace)


def repeat_tokens(tokens: Column, times: int) -> Column:
    """The list repeated ``times`` times ([a, b] x 2 = [a, b, a, b])."""
    return F.flatten(F.array_repeat(tokens, times))


def join_tokens(tokens: Column) -> Column:
    """Join a token list with single spaces; an empty list gives ''."""
    return F.array_join(F.coalesce(tokens, empty_strings()), " ")


def assemble_document(parts: Sequence[Column]) -> Column:
    """Concatenate token lists in order (NULL lists count as empty), joined by spaces."""
    return join_tokens(F.concat(*[F.coalesce(p, empty_strings()) for p in parts]))


def tokenize(document: Column) -> Column:
    """Lowercase, then every maximal run of two or more word characters, in order."""
    return F.coalesce(F.regexp_extract_all(F.lower(document), F.lit(TERM), 1), empty_strings())


def remove_stop_words(tokens: Column, stop_words: Iterable[str] | None = ENGLISH_STOP_WORDS) -> Column:
    """Drop tokens found in the stop list (an IN-set test per token)."""
    words = list(stop_words or ())
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def word_ngrams(tokens: Column, max_n: int) -> Column:
    """The tokens, then (for max_n >= 2) each adjacent pair joined by one space."""
    if max_n <= 1:
        return tokens
    if max_n != 2:
        raise ValueError("only unigrams and bigrams are supported")
    n = F.size(tokens)
    bigrams = F.when(
        n >= 2,
        F.zip_with(F.slice(tokens, 1, n - 1), F.slice(tokens, 2, n - 1),
                   lambda a, b: F.concat(a, F.lit(" "), b)),
    ).otherwise(empty_strings())
    return F.concat(tokens, bigrams)


def analyze_text(document: Column, ngram_max: int = 1,
                 stop_words: Iterable[str] | None = ENGLISH_STOP_WORDS) -> Column:
    """Terms of a document: tokenize, drop stop words, then add n-grams."""
    return word_ngrams(remove_stop_words(tokenize(document), stop_words), ngram_max)
