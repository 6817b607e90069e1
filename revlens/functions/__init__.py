"""Column expressions shared by every operator."""

from revlens.functions.text import (
    clean_text,
    combine_title_text,
    is_non_ascii,
    label_to_long,
    na_to_null,
    ngram_terms,
    prepared_document,
    raw_word_count,
    raw_word_chars,
    strip_unicode,
    higher_ngrams,
    with_term_counts,
    tokens,
    word_count,
    words,
)

__all__ = [
    "clean_text",
    "combine_title_text",
    "is_non_ascii",
    "label_to_long",
    "na_to_null",
    "ngram_terms",
    "prepared_document",
    "raw_word_count",
    "raw_word_chars",
    "strip_unicode",
    "higher_ngrams",
    "with_term_counts",
    "tokens",
    "word_count",
    "words",
]
