"""Quality rules for documents, with a test against their language's usual distributions.

Everything runs as column expressions: one pass counts words, symbols, repeats
and two histograms per document, the corpus gives each language's reference
histograms, and the Jensen-Shannon distance to them tells unusual documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import saved

# The most frequent function words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "with", "by", "from"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "una"],
}
# Character classes of the histogram; what is in none of them counts as other.
CLASSES = {"lower": r"\p{Ll}\p{Lo}\p{M}", "space": r" \t-\r", "upper": r"\p{Lu}\p{Lt}", "digit": r"\p{N}", "mark": r".,;:!?'\"()-"}
MIN_WORDS = 50
MIN_COMMON = 20
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.7


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")


def three_word_windows(words: str) -> Column:
    """``(hash, start)`` of each window of three words, sorted."""
    w = F.col(words)
    starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))
    hashed = F.transform(starts, lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
    return F.sort_array(hashed)


def repeated_words(windows: str) -> Column:
    """How many words lie in windows that occur more than once.

    Equal windows are neighbours in sorted order; a window's three words count
    as far as the repeated window before it does not cover them.
    """
    w = F.col(windows)
    repeated = F.filter(w, lambda x, i: F.coalesce((x["h"] == F.get(w, i - 1)["h"]) | (x["h"] == F.get(w, i + 1)["h"]), F.lit(False)))
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    begin = F.struct(F.lit(-3).alias("at"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        starts, begin, lambda s, i: F.struct(i.alias("at"), (s["n"] + F.least(F.lit(3), i - s["at"])).alias("n")), lambda s: s["n"]
    )


def shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)
    return F.transform(counts, lambda x: F.try_divide(x, total))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance of two histograms of shares: 0 if equal, 1 if they share nothing."""

    def term(x: Column, m: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)

    parts = F.zip_with(p, q, lambda x, y: (term(x, (x + y) / 2) + term(y, (x + y) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda s, x: s + x), F.lit(0.0)))


def measure(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """Counts and histograms of each document.

    A lambda computes what it refers to for every element, unless that is a
    column of an earlier projection that other expressions use too. Hence the
    steps, and each shared column's second use.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc"), F.col(lang_col).cast("string").alias("lang"), text.alias("rest0"))
    common = F.coalesce(*[F.when(F.col("lang") == k, F.array(*map(F.lit, v))) for k, v in COMMON_WORDS.items()], F.array().cast("array<string>"))
    rows = rows.withColumns(
        {
            "words": words_of(F.col("rest0")),
            "common": common,
            "lines": F.filter(F.split("rest0", "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
        }
    )
    rows = rows.withColumns({"windows": three_word_windows("words"), "found": F.filter("words", lambda w: F.array_contains("common", w))})
    # Each class is taken out of what the classes before it have left.
    for i, members in enumerate(CLASSES.values()):
        rows = rows.withColumn(f"rest{i + 1}", F.regexp_replace(f"rest{i}", f"[{members}]+", ""))
    sizes = [F.length(f"rest{i}").cast("double") for i in range(len(CLASSES) + 1)]
    counts = [a - b for a, b in zip(sizes, sizes[1:])]
    return rows.select(
        "doc",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        (sizes[0] - counts[1]).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(f"rest{len(CLASSES)}", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words("windows").alias("n_repeat_words"),
        F.array(*counts, sizes[-1]).alias("classes"),
        F.transform("common", lambda c: F.size(F.filter("found", lambda w: w == c)).cast("double")).alias("common"),
        F.size("found").alias("n_common"),
    )


def references(measured: DataFrame) -> DataFrame:
    """Each language's mean shares per histogram bin, over its documents of enough words."""
    long = measured.where((F.col("n_words") >= MIN_WORDS) & F.col("lang").isNotNull())
    bins = len(CLASSES) + 1

    def mean_of(name: str, size: int) -> Column:
        return F.array(*[F.coalesce(F.avg(F.get(name, F.lit(i))), F.lit(0.0)) for i in range(size)])

    widest = max(map(len, COMMON_WORDS.values()))
    split = long.select("lang", shares(F.col("classes")).alias("c"), shares(F.col("common")).alias("w"))
    return split.groupBy("lang").agg(mean_of("c", bins).alias("usual_classes"), mean_of("w", widest).alias("usual_common"))


def judge_quality(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per input row: id, counts, ``base_failed``, distances and ``kept``.

    A document fails the base rules with fewer than 50 words or with more than
    half of them in repeated windows of three. It is kept if it passes and its
    character classes and common words are near those of its language. The
    second histogram needs ``MIN_COMMON`` common words to count. Without a
    language, or for one without common words here, only what is known counts.
    A null text has no words. Counts are saved under ``folder`` on the way.
    """
    measured = saved(measure(docs, id_col, text_col, lang_col), f"{folder}/measured")
    rows = measured.join(references(measured), "lang", "left").select(
        measured["*"],
        jensen_shannon(shares(F.col("classes")), F.col("usual_classes")).alias("class_distance"),
        F.when(F.col("n_common") >= MIN_COMMON, jensen_shannon(shares(F.col("common")), F.col("usual_common"))).alias("word_distance"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    near = (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE) & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.select(
        F.col("doc").alias(id_col), *counts, failed.alias("base_failed"), (~failed & near).alias("kept"), "class_distance", "word_distance"
    )
