"""Text column expressions.

Everything here returns a ``Column`` built from Spark's own string, regex and
higher-order array functions, so it runs inside whole-stage code generation
with no Python in the row path.

There are four distinct notions of a "word" in this library; keep them apart:

* raw words: maximal runs of non-whitespace in the raw text (profiling);
* profile words: lower-cased whole ASCII words of three or more letters;
* cleaned words: space-separated words of the cleaned document (OOV rate);
* tokens: cleaned words of two or more letters (TF-IDF terms).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: the White_Space property plus the four information
# separators U+001C..U+001F, which Python's str.strip() also removes.
WHITESPACE_CLASS = r"\s\x1c-\x1f"
_STRIP_PATTERN = r"(?U)\A[" + WHITESPACE_CLASS + r"]+|[" + WHITESPACE_CLASS + r"]+\z"
_RAW_WORD_PATTERN = r"(?U)[^" + WHITESPACE_CLASS + r"]+"

# Standard missing-value tokens that the profiling null policy turns into
# nulls (exact, case-sensitive matches).
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace (not zero-width space)."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def combine_title_text(title: Column | str, text: Column | str) -> Column:
    """Title, one space, body; a null part is empty; the result is stripped."""
    joined = F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "), F.coalesce(_col(text), F.lit("")))
    return strip_unicode(joined)


def clean_text(c: Column | str) -> Column:
    """The shared lossy cleaning used by training and scoring.

    Null becomes empty; Unicode lower-case; every ``<...>`` span (newlines
    included, leftmost first) becomes a space; every run of characters outside
    ``a-z`` becomes one space; surrounding spaces are trimmed.
    """
    s = F.lower(F.coalesce(_col(c), F.lit("")))
    s = F.regexp_replace(s, r"<[^>]+>", " ")
    s = F.regexp_replace(s, r"[^a-z]+", " ")
    return F.trim(s)


def prepared_document(title: Column | str, text: Column | str) -> Column:
    """clean(title + ' ' + text): the document that models see."""
    return clean_text(F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "), F.coalesce(_col(text), F.lit(""))))


def word_count(clean_doc: Column | str) -> Column:
    """Number of space-separated words of a cleaned document (0 when empty)."""
    return F.regexp_count(_col(clean_doc), F.lit("[^ ]+")).cast("bigint")


def words(clean_doc: Column | str) -> Column:
    """Space-separated words of a cleaned document, repeats kept, in order."""
    return F.regexp_extract_all(_col(clean_doc), F.lit("[a-z]+"), 0)


def tokens(clean_doc: Column | str) -> Column:
    """TF-IDF tokens: cleaned words of two or more letters, in order."""
    return F.regexp_extract_all(_col(clean_doc), F.lit("[a-z]{2,}"), 0)


def ngram_terms(toks: str, ngram_max: int) -> Column:
    """All tokens, then every n-gram for n = 2..ngram_max, each in order.

    ``toks`` must name a column (not an expression): the n-gram lambda reads
    it once per position, and a column is read, not recomputed. One-letter
    words are already gone from the tokens, so a bigram spans them.
    """
    t = F.col(toks)
    return F.concat(t, higher_ngrams(toks, ngram_max)) if ngram_max >= 2 else t


def higher_ngrams(toks: str, ngram_max: int) -> Column:
    """Every n-gram for n = 2..ngram_max of the token column ``toks``."""
    t = F.col(toks)
    def gram_at(n: int):
        # A one-argument lambda: Spark passes the position only.
        return lambda i: F.array_join(F.slice(t, i, n), " ")

    parts = []
    for n in range(2, int(ngram_max) + 1):
        parts.append(
            F.when(F.size(t) >= n, F.transform(F.sequence(F.lit(1), F.size(t) - (n - 1)), gram_at(n))).otherwise(
                F.array().cast("array<string>")
            )
        )
    if not parts:
        return F.array().cast("array<string>")
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def with_term_counts(df, terms: Column, out: str):
    """Add ``out``: the distinct terms of ``terms`` with their counts.

    The result is ``array<struct<term: string, tf: bigint>>`` sorted by term.
    The array is sorted once and split into runs, so counting is O(n log n)
    per row and needs no shuffle: every document is counted inside its row.
    Intermediate arrays are separate columns so that lambdas read them
    instead of recomputing them per element.
    """
    s, st = f"{out}__sorted", f"{out}__starts"
    df = df.withColumn(s, F.array_sort(terms))
    n = F.size(F.col(s))
    df = df.withColumn(
        st,
        F.filter(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: (n > 0) & ((i == 1) | (F.try_element_at(F.col(s), i) != F.try_element_at(F.col(s), i - 1))),
        ),
    )
    df = df.withColumn(
        out,
        F.transform(
            F.col(st),
            lambda start, k: F.struct(
                F.try_element_at(F.col(s), start).alias("term"),
                (F.coalesce(F.try_element_at(F.col(st), k + 2), n + 1) - start).cast("bigint").alias("tf"),
            ),
        ),
    )
    return df.drop(s, st)


def raw_word_count(c: Column | str) -> Column:
    """Maximal runs of non-whitespace characters in raw text."""
    return F.regexp_count(F.coalesce(_col(c), F.lit("")), F.lit(_RAW_WORD_PATTERN)).cast("bigint")


def raw_word_chars(c: Column | str) -> Column:
    """Total code points inside raw words (all non-whitespace characters)."""
    return F.length(F.regexp_replace(F.coalesce(_col(c), F.lit("")), r"(?U)[" + WHITESPACE_CLASS + r"]+", "")).cast(
        "bigint"
    )


def label_to_long(c: Column | str) -> Column:
    """A label converts when, after trimming spaces, it is an optional sign and
    decimal digits within the long range; anything else is null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint")).otherwise(F.lit(None).cast("bigint"))


def na_to_null(c: Column | str) -> Column:
    """Profiling null policy: a value equal to a standard NA token is null."""
    col = _col(c)
    return F.when(col.isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(col)


def is_non_ascii(c: Column | str) -> Column:
    """True when a non-null text holds any code point above U+007F."""
    return F.coalesce(_col(c).rlike(r"[^\x00-\x7F]"), F.lit(False))
