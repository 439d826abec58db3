"""Text cleaning: ASCII word tokens, stop-word removal and accent folding."""

from __future__ import annotations

import re
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words the description cleaner drops on top of the standard English list.
EXTRA_STOP_WORDS = ("of", "by", "key", "features")

# Latin letters with diacritics and the base letter each folds to, position by position.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ"
UNACCENTED = "aaaaaaceeeeiiiinooooouuuuyyAAAAAACEEEEIIIINOOOOOUUUUY"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ascii_tokens(col: str | Column) -> Column:
    """Maximal runs of ASCII letters and digits, lower-cased, in order, repeats kept.

    Every other character separates tokens, so no token is empty.  NULL text
    gives NULL; text without any run gives an empty array.
    """
    runs = F.regexp_extract_all(_c(col), F.lit("[A-Za-z0-9]+"), 0)
    return F.transform(runs, lambda t: F.lower(t))


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    """Spark ML's bundled English stop-word list plus the extra catalog words.

    Split like the tokens they are compared with: ``doesn't`` gives ``doesn`` and ``t``.
    """
    from pyspark.ml.feature import StopWordsRemover

    words = StopWordsRemover.loadDefaultStopWords("english")
    pieces = [piece for word in words for piece in re.findall("[a-z0-9]+", word.lower())]
    return tuple(dict.fromkeys([*pieces, *EXTRA_STOP_WORDS]))


def remove_stop_words(tokens: str | Column, words: tuple[str, ...] | None = None) -> Column:
    """Drop stop words from a token array, keeping order and repeats; NULL stays NULL."""
    stop = F.array(*[F.lit(w) for w in (words or english_stop_words())])
    return F.filter(_c(tokens), lambda t: ~F.array_contains(stop, t))


def fold_accents(col: str | Column) -> Column:
    """Replace Latin letters carrying diacritics by their base letter; all else unchanged."""
    return F.translate(_c(col), ACCENTED, UNACCENTED)
