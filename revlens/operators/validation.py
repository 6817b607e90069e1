"""Data-contract checks and data-quality aggregates.

Every check over a table is one aggregate pass (``count_if`` per rule),
reshaped to a row per rule; failing records are listed by exploding the
rules each row breaks. A rule is any boolean ``Column``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import text as tx

MAX_TITLE_CHARS = 500
MAX_TEXT_CHARS = 10000
IMBALANCE_SHARE = 0.8


@dataclass(frozen=True)
class Rule:
    """A named rule: ``fails`` marks a breaking row, ``value`` is reported."""

    name: str
    fails: Column
    value: Column


def review_rules(id_col="review_id", title_col="title", text_col="review_text", label_col="sentiment") -> list[Rule]:
    """The raw review contract. Value rules skip nulls; not-null rules report them."""
    rid, title, text, label = F.col(id_col), F.col(title_col), F.col(text_col), F.col(label_col)
    as_long = tx.label_to_long(label)
    null_str = F.lit(None).cast("string")
    return [
        Rule("review_id_not_null", rid.isNull(), null_str),
        Rule("review_id_not_empty", rid == "", rid.cast("string")),
        Rule("title_max_length", title.isNotNull() & (F.length(title) > MAX_TITLE_CHARS), title),
        Rule("review_text_not_null", text.isNull(), null_str),
        Rule("review_text_not_empty", text.isNotNull() & (F.length(text) == 0), text),
        Rule("review_text_max_length", F.length(text) > MAX_TEXT_CHARS, text),
        Rule("sentiment_not_null", label.isNull(), null_str),
        Rule("sentiment_type", label.isNotNull() & as_long.isNull(), label.cast("string")),
        Rule("sentiment_in_set", as_long.isNotNull() & ~as_long.isin(0, 1), label.cast("string")),
    ]


SENTENCE_COLUMNS = ("review", "label")


def sentence_rules(df: DataFrame, review_col="review", label_col="label") -> list[Rule]:
    """The strict two-column sentence contract."""
    missing = [c for c in SENTENCE_COLUMNS if c not in df.columns]
    extra = [c for c in df.columns if c not in SENTENCE_COLUMNS]
    review, label = F.col(review_col), F.col(label_col)
    return [
        Rule("columns_exact", F.lit(bool(missing or extra)), F.lit(",".join(missing + extra))),
        Rule("review_not_null", review.isNull(), F.lit(None).cast("string")),
        Rule("review_not_empty", review.isNotNull() & (F.length(review) == 0), review),
        Rule("review_max_length", F.length(review) > MAX_TEXT_CHARS, review),
        Rule("label_not_null", label.isNull(), F.lit(None).cast("string")),
        Rule("label_in_set", label.isNotNull() & ~label.isin(0, 1), label.cast("string")),
    ]


def rule_violations(df: DataFrame, rules: list[Rule], constant_counts: dict | None = None) -> DataFrame:
    """``(rule, n_failed)``, one row per rule, all rules present."""
    constant_counts = constant_counts or {}
    exprs = [
        (F.lit(constant_counts[r.name]) if r.name in constant_counts else F.count_if(F.coalesce(r.fails, F.lit(False))))
        .cast("bigint")
        .alias(r.name)
        for r in rules
    ]
    row = df.agg(*exprs)
    return row.unpivot([], [r.name for r in rules], "rule", "n_failed")


def failure_cases(df: DataFrame, rules: list[Rule], id_col: str = "review_id") -> DataFrame:
    """``(id, rule, value)``, one row per (input row, broken rule)."""
    broken = F.array_compact(
        F.array(*[F.when(F.coalesce(r.fails, F.lit(False)), F.struct(F.lit(r.name).alias("rule"), r.value.alias("value"))) for r in rules])
    )
    return (
        df.select(F.col(id_col).cast("string").alias(id_col), F.explode_outer(broken).alias("f"))
        .where(F.col("f").isNotNull())
        .select(id_col, "f.rule", "f.value")
    )


def missing_values(df: DataFrame, nan_columns: tuple[str, ...] = ()) -> DataFrame:
    """``(column_name, n_null, pct_null)`` for every column; NaN counts as
    missing in ``nan_columns``."""
    cols = df.columns

    def missing(c):
        m = F.col(c).isNull()
        return (m | F.isnan(c)) if c in nan_columns else m

    row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(missing(c)).cast("bigint").alias(c) for c in cols])
    long = row.unpivot(["_n"], cols, "column_name", "n_null")
    return long.select(
        "column_name", "n_null", F.coalesce(F.try_divide(100.0 * F.col("n_null"), F.col("_n")), F.lit(0.0)).alias("pct_null")
    )


def duplicate_count(df: DataFrame, subset: list[str]) -> DataFrame:
    """Surplus rows beyond the first per key; null keys form one group.

    Groups are counted with a map-side combine, so a hot key costs one
    record per task before the shuffle.
    """
    groups = df.groupBy(*subset).agg(F.count(F.lit(1)).alias("_c"))
    row = groups.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("n_rows"), F.count(F.lit(1)).alias("_g"))
    return row.select(
        F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("n_rows") - F.col("_g")).cast("bigint").alias("n_duplicates"),
        F.coalesce(F.try_divide(100.0 * (F.col("n_rows") - F.col("_g")), F.col("n_rows")), F.lit(0.0)).alias(
            "pct_duplicates"
        ),
    )


# What delivered files must hold.
REVIEW_FILE = {"review_id": "text", "title": "text", "review_text": "text", "sentiment": "integer"}
SENTENCE_FILE = {"review": "text", "label": "integer"}


def file_columns(files: dict[str, DataFrame], required: dict[str, str], strict: bool) -> DataFrame:
    """Compare the columns that files have with those they need.

    ``required`` maps names to ``text`` or ``integer``; with ``strict`` no
    others are allowed. One row per file and column: status, how many values of
    an integer column don't convert, and whether the whole file is accepted.
    """
    parts = []
    for name, df in files.items():
        status = {c: "ok" if c in df.columns else "missing" for c in required}
        status |= {c: "refused" if strict else "extra" for c in df.columns if c not in required}
        whole = [c for c, kind in required.items() if kind == "integer" and status[c] == "ok"]
        bad = [F.count_if(F.col(f"`{c}`").isNotNull() & tx.label_to_long(F.col(f"`{c}`").cast("string")).isNull()).alias(c) for c in whole]
        rows = [
            F.struct(F.lit(c).alias("column_name"), F.lit(s).alias("status"), (F.col(c) if c in whole else F.lit(0).cast("bigint")).alias("n_unconvertible"))
            for c, s in status.items()
        ]
        fine = F.lit(not {"missing", "refused"} & set(status.values()))
        for c in whole:
            fine = fine & (F.col(c) == 0)
        counted = df.agg(F.count("*").alias("rows in file"), *bad)
        parts.append(counted.select(F.lit(name).alias("file"), fine.alias("accepted"), F.explode(F.array(*rows)).alias("r")))
    return reduce(DataFrame.unionByName, parts).select("file", "r.*", "accepted")


def type_coercion_failures(df: DataFrame, required: tuple[str, ...] = ("review_id", "title", "review_text", "sentiment"),
                           label_col: str = "sentiment") -> DataFrame:
    """Distinct raw label values that do not convert to a long, with counts,
    plus a row per required column missing from the input."""
    spark = df.sparkSession
    missing = [c for c in required if c not in df.columns]
    missing_rows = spark.createDataFrame([(c, None, 0) for c in missing], "column_name string, bad_value string, n_rows bigint")
    if label_col not in df.columns:
        return missing_rows
    label = F.col(label_col)
    bad = (
        df.where(label.isNotNull() & tx.label_to_long(label).isNull())
        .groupBy(label.cast("string").alias("bad_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(label_col).alias("column_name"), "bad_value", "n_rows")
    )
    return bad.unionByName(missing_rows)


def non_ascii_count(df: DataFrame, text_col: str = "review_text") -> DataFrame:
    """Rows whose non-null text holds a code point above U+007F."""
    row = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(tx.is_non_ascii(text_col)).alias("n_non_ascii"))
    return row.select(
        "n_rows",
        "n_non_ascii",
        F.coalesce(F.try_divide(100.0 * F.col("n_non_ascii"), F.col("n_rows")), F.lit(0.0)).alias("pct_non_ascii"),
    )


def length_outliers(df: DataFrame, text_col: str = "review_text") -> DataFrame:
    """Texts outside the 1.5 * IQR fences of text length (exact quartiles).

    Lengths are first reduced to a histogram (distinct length, count); the
    quartiles and both counts are then computed on the histogram alone.
    """
    hist = df.where(F.col(text_col).isNotNull()).groupBy(F.length(text_col).alias("len")).agg(
        F.count(F.lit(1)).alias("c")
    )
    q = hist.agg(
        F.sum("c").cast("bigint").alias("n_texts"),
        F.percentile(F.col("len"), F.array(F.lit(0.25), F.lit(0.75)), F.col("c")).alias("q"),
    ).select("n_texts", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    # One row of five numbers reaches the driver; the counts then run on the
    # histogram with the fences as literals.
    r = q.first()
    if r is None or r["q1"] is None:
        return q.select(
            F.coalesce("n_texts", F.lit(0)).cast("bigint").alias("n_texts"), "q1", "q3",
            F.lit(None).cast("double").alias("low_fence"), F.lit(None).cast("double").alias("high_fence"),
            F.lit(0).cast("bigint").alias("n_short"), F.lit(0).cast("bigint").alias("n_long"),
        )
    q1, q3 = float(r["q1"]), float(r["q3"])
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    return hist.agg(
        F.lit(int(r["n_texts"])).cast("bigint").alias("n_texts"),
        F.lit(q1).alias("q1"),
        F.lit(q3).alias("q3"),
        F.lit(low).alias("low_fence"),
        F.lit(high).alias("high_fence"),
        F.coalesce(F.sum(F.when(F.col("len") < low, F.col("c"))), F.lit(0)).cast("bigint").alias("n_short"),
        F.coalesce(F.sum(F.when(F.col("len") > high, F.col("c"))), F.lit(0)).cast("bigint").alias("n_long"),
    )


def label_balance(df: DataFrame, label: Column) -> DataFrame:
    """Count and share of each non-null label; shares use all rows.

    The warning holds when there are not exactly two labels or a share is
    above 80%.
    """
    per = df.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))
    # The window runs over the grouped table: one row per distinct label.
    everything = Window.partitionBy()
    total = F.sum("n_rows").over(everything)
    k = F.count(F.col("label")).over(everything)
    top = F.max(F.when(F.col("label").isNotNull(), F.col("n_rows"))).over(everything)
    warn = (k != 2) | (F.coalesce(top / total, F.lit(0.0)) > IMBALANCE_SHARE)
    return (
        per.select("label", "n_rows", (F.col("n_rows") / total).alias("share"), warn.alias("imbalance_warning"))
        .where(F.col("label").isNotNull())
    )


def dataset_summary(df: DataFrame) -> DataFrame:
    """``(position, column_name, data_type, n_rows, n_columns)`` per column."""
    fields = df.schema.fields
    n_cols = len(fields)
    row = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"),
                        F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col("n_rows").alias("n_rows"),
                        F.lit(n_cols).alias("n_columns"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
    )


CHECKS = ("schema", "missing_values", "duplicates", "encoding", "outliers", "label_balance")


def validation_report(counts: dict[str, Column], one_row: DataFrame) -> DataFrame:
    """Six rows ``(check_name, n_issues, status, review_recommended)``.

    ``one_row`` is a one-row DataFrame holding a column per check. FAILED
    only on schema issues; review is recommended on nulls, duplicates or
    outliers; encoding and label balance affect neither.
    """
    status = F.when(F.col("schema") > 0, F.lit("FAILED")).otherwise(F.lit("PASSED"))
    review = (F.col("missing_values") > 0) | (F.col("duplicates") > 0) | (F.col("outliers") > 0)
    wide = one_row.select(*[counts[c].cast("bigint").alias(c) for c in CHECKS])
    return wide.select(
        status.alias("status"), review.alias("review_recommended"), *CHECKS
    ).unpivot(["status", "review_recommended"], list(CHECKS), "check_name", "n_issues").select(
        "check_name", "n_issues", "status", "review_recommended"
    )
