"""Chat transcripts as training text, with the characters that bear loss.

The template is a black box: a function from turns to text. Turns are located
by rendering growing prefixes of a conversation and comparing each output with
the one before. A template that changes earlier output is detected that way.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# Strings that chat tokenizers read as control tokens.
CONTROLS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_rest = "|".join(re.escape(c[1:]) for c in CONTROLS)
PLAIN = re.compile(rf"([<\[])(?=\\*(?:{_rest}))")
ESCAPED = re.compile(rf"([<\[])\\(?=\\*(?:{_rest}))")


def escape(text: str) -> str:
    """Put a backslash into every control string; one more where some are."""
    return PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return ESCAPED.sub(r"\1", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between start and end marks, after its role."""
    return "".join(
        f"<|im_start|>{escape(role.replace('%', '%25').replace(chr(10), '%0A'))}\n{escape(text)}<|im_end|>\n" for role, text in turns
    )


def parse_marked(text: str) -> list[Turn]:
    """The turns of a text made by :func:`marked_turns`."""
    turns = []
    for part in text.split("<|im_start|>")[1:]:
        role, _, body = part.partition("\n")
        role = unescape(role).replace("%0A", "\n").replace("%25", "%")
        turns.append((role, unescape(body.removesuffix("<|im_end|>\n"))))
    return turns


def first_difference(a: str, b: str) -> int:
    """Where two different texts of one length begin to differ."""
    low, high = 0, len(a)
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def turn_spans(template: Template, turns: list[Turn]) -> Iterator[tuple[int, int, bool]]:
    """For each turn: start and end of its text in the output, and whether earlier output stayed.

    Two renderings of the turn with one-letter texts show how much the template
    puts before and after any text.
    """
    before = template([])
    for n, (role, _) in enumerate(turns):
        past, now = turns[:n], template(turns[: n + 1])
        probes = [template([*past, (role, letter)]) for letter in "01"]
        start = first_difference(*probes)
        yield start, len(now) - (len(probes[0]) - start - 1), now.startswith(before)
        before = now


def format_conversations(
    rows: DataFrame,
    template: Template = marked_turns,
    learn_from: tuple[str, ...] = ("assistant",),
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: id, ``n_turns``, ``formatted``, ``loss_spans`` and ``rewrites``.

    Turns are ordered by number, then role and text, null numbers first; null
    roles and texts count as empty. ``loss_spans`` are start and end, in code
    points of ``formatted``, of the texts of the roles in ``learn_from``.
    ``rewrites`` counts turns after which the template changed earlier output;
    such a conversation has no spans, since they would not hold in the end.

    A conversation is one training text and must fit in memory. Rendering all
    its prefixes takes time with the square of its length.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    whole = rows.select(F.col(conv_col).alias("conv"), turn.alias("turn")).groupBy("conv")
    whole = whole.agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    @F.pandas_udf("formatted string, loss_spans array<struct<start:long,end:long>>, rewrites long")
    def render(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        out = []
        for turns in (list(zip(r, t)) for r, t in zip(roles, texts)):
            spans = list(turn_spans(template, turns))
            rewrites = sum(not stayed for _, _, stayed in spans)
            loss = [{"start": s, "end": e} for (s, e, _), (role, _) in zip(spans, turns) if role in learn_from]
            out.append((template(turns), [] if rewrites else loss, rewrites))
        return pd.DataFrame(out, columns=["formatted", "loss_spans", "rewrites"])

    made = whole.withColumn("made", render("turns.role", "turns.text"))
    return made.select(F.col("conv").alias(conv_col), F.size("turns").cast("long").alias("n_turns"), "made.*")


def read_back(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Digests of formatted conversations, computed from the output alone.

    ``turns_sha256`` covers role and text of each parsed turn, each followed by
    a line end; ``loss_chars`` and ``loss_sha256`` the text under the loss
    spans without escapes. Only for the default template.
    """
    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = []
        for text, low, high in zip(texts, starts, ends):
            turns = parse_marked(text)
            loss = "".join(unescape(text[a:b]) for a, b in zip(low, high))
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            out.append((len(turns), sha256(said.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(text)))
        return pd.DataFrame(out, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    found = formatted.select(conv_col, digest("formatted", "loss_spans.start", "loss_spans.end").alias("d"))
    return found.select(conv_col, "d.*")
