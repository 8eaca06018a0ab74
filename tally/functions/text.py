"""Tokenizers for the two text analyses.

The word index and the happiness score tokenize differently on purpose: the index folds case and
strips punctuation so that ``Moon`` and ``MOON!`` are one word; the scorer looks raw
whitespace-separated tokens up in the lexicon as they are, so ``Love`` and ``home!`` miss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the word index: space, tab, newline, carriage return and form feed only.
# A vertical tab or a no-break space stays inside a token.
WORD_DELIMITERS = "[ \\t\\n\\r\\f]+"

# A kept word: after lower-casing, an optional run of edge punctuation (ASCII punctuation,
# inverted exclamation and question marks), ASCII letters only, then optional edge punctuation.
# \z is the very end; $ would also match before a final line terminator such as U+0085.
WORD_TOKEN = "\\A[\\p{Punct}¡¿]*([a-z]+)[\\p{Punct}¡¿]*\\z"

# Punctuation at either end of a token.
WORD_EDGES = "\\A[\\p{Punct}¡¿]+|[\\p{Punct}¡¿]+\\z"

# Separators of the scorer: every character that Python's str.isspace() accepts, namely
# tab, newline, vertical tab, form feed, carriage return, the separators 0x1C to 0x1F, space,
# next line 0x85, no-break space 0xA0, ogham space 0x1680, en quad to hair space 0x2000-0x200A,
# line separator 0x2028, paragraph separator 0x2029, narrow no-break space 0x202F,
# medium mathematical space 0x205F and ideographic space 0x3000.
SCORE_DELIMITERS = r"(?U)[\s\x1C-\x1F]+"


def word_tokens(line: Column) -> Column:
    """Array of normalized index words of ``line``; dropped tokens become empty strings.

    Lower-casing happens once per line before the split; a separator never changes case.
    """
    raw = F.split(F.lower(line), WORD_DELIMITERS)
    return F.transform(raw, lambda token: F.regexp_extract(token, WORD_TOKEN, 1))


def score_tokens(text: Column) -> Column:
    """Array of raw scorer tokens of ``text``; empty strings at the edges are removed.

    NULL or blank text gives an empty array.
    """
    raw = F.split(F.coalesce(text, F.lit("")), SCORE_DELIMITERS)
    return F.filter(raw, lambda token: token != "")


def loose_words(text: Column, delimiters: str = WORD_DELIMITERS) -> Column:
    """Array of lower-cased words without punctuation at their ends; ``don't`` and ``x2`` stay, empty words do not."""
    bare = F.transform(F.split(F.lower(text), delimiters), lambda token: F.regexp_replace(token, WORD_EDGES, ""))
    return F.filter(bare, lambda word: word != "")
