"""Format conversations as training windows with a loss mask.

Each turn is written as ``<|turn|>role<|text|>words<|end|>``. A text may hold such marks, or those that
other chat formats use, and must not be taken for one: a backslash after the first character of each mark
makes it ordinary text, and is taken away again when reading. A long conversation becomes several windows
of whole turns. All of them start with the system turn and repeat the last turns of the window before;
repeated turns carry no loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What opens a mark: "<" before "|", "s>" or "/s>", and "[" before "INST]" or "/INST]".
ESCAPE = r"(<(?=\\*(?:\||/?s>))|\[(?=\\*/?INST\]))"
UNESCAPE = r"(<(?=\\+(?:\||/?s>))|\[(?=\\+/?INST\]))\\"
TOKEN = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]"
BUDGET = 1024
HISTORY = 256
# The marks around a turn count as three tokens.
MIN_TOKENS = 3
TARGET, SYSTEM = "assistant", "system"


def escaped(text: str | Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), F.lit(ESCAPE), F.lit(r"$1\\"))


def unescaped(text: str | Column) -> Column:
    return F.regexp_replace(text, F.lit(UNESCAPE), F.lit("$1"))


def window_starts(turns: Column, budget: int, history: int) -> Column:
    """Positions (from 0) of the turns that open a window, from the running token totals of the turns.

    A window takes turns while their tokens, with the system turn and ``history``, fit the budget.
    """
    room = F.greatest(F.lit(1), F.lit(budget - history) - F.when(
        turns[0].role == SYSTEM, turns[0].total).otherwise(0))
    empty = F.struct(F.array(F.lit(0)).alias("starts"), F.lit(0).cast("long").alias("base"))
    return F.aggregate(
        turns, empty,
        lambda s, t: F.when((t.total - s.base > room) & (t.at > F.element_at(s.starts, -1)),
                            F.struct(F.concat(s.starts, F.array(t.at)).alias("starts"),
                                     (t.total - t.tokens).alias("base"))).otherwise(s),
        lambda s: s.starts)


def window_turns(budget: int, history: int) -> Column:
    """For each of ``starts``, ``turns`` as written in that window and how many of them only give context:
    the system turn, and the last turns before the window that fit ``history`` and what the window's own
    turns leave of the budget."""
    turns = F.col("turns")
    system = (turns[0].role == SYSTEM).cast("int")
    free = budget - F.when(turns[0].role == SYSTEM, turns[0].total).otherwise(0)
    reach = history // MIN_TOKENS  # no more turns than this can fit

    def window(first: Column, i: Column) -> Column:
        end = F.coalesce(F.get("starts", i + 1), F.size(turns))
        since = F.greatest(first - reach, system)
        before = F.get(turns, first - 1).total
        room = F.least(F.lit(history), free - (F.get(turns, end - 1).total - before))
        context = F.concat(
            F.slice(turns, 1, F.least(first, system)),
            F.filter(F.slice(turns, since + 1, F.greatest(first - since, F.lit(0))),
                     lambda t: before - t.total + t.tokens <= room))
        return F.struct(F.size(context).alias("n_context"),
                        F.concat(context, F.slice(turns, first + 1, end - first)).alias("turns"))

    return F.transform("starts", window)


def loss_spans(turns: Column, n_context: Column) -> Column:
    """Start (from 0) and length of each target text in the written window, context turns left out."""
    spans = F.array().cast("array<struct<start: int, length: int>>")
    begin = F.struct(F.lit(0).alias("n"), F.lit(0).alias("chars"), spans.alias("spans"))

    def add(s: Column, t: Column) -> Column:
        head, body = F.length(t["head"]), F.length(t["body"])
        span = F.array(F.struct((s.chars + head).alias("start"), body.alias("length")))
        return F.struct((s.n + 1).alias("n"), (s.chars + head + body + len(END)).alias("chars"),
                        F.when((s.n >= n_context) & (t.role == TARGET), F.concat(s.spans, span))
                        .otherwise(s.spans).alias("spans"))

    return F.aggregate(turns, begin, add, lambda s: s.spans)


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY,
                         conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per window: the conversation, ``window`` (from 0), ``text``, ``n_context`` (how many of
    its first turns only give context) and ``loss`` (start and length of each target text).

    Tokens are words, numbers and single marks. Turns are ordered by number, then role and text, nulls
    first; repeated rows are turns of their own; null roles and texts count as empty. A turn is never cut:
    one that fills the budget beside the system turn gets a window without history, and only such a window
    may exceed the budget. Rows with a null conversation form one.
    """
    rows = turns.select(
        F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("said"))
    ordered = Window.partitionBy("conv").orderBy("turn", "role", "said")
    rows = rows.withColumn("tokens", F.regexp_count("said", F.lit(TOKEN)) + MIN_TOKENS)
    rows = rows.select("conv", F.struct(
        (F.row_number().over(ordered) - 1).alias("at"), "role",
        F.sum("tokens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
        F.col("tokens").cast("long").alias("tokens"),
        F.concat(F.lit(TURN), escaped("role"), F.lit(TEXT)).alias("head"),
        escaped("said").alias("body")).alias("t"))
    whole = rows.groupBy("conv").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    cut = whole.select("conv", "turns", window_starts(F.col("turns"), budget, history).alias("starts"))
    windows = cut.select("conv", F.posexplode(window_turns(budget, history)).alias("window", "w")).select(
        "conv", "window", "w.*")
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    return windows.select(F.col("conv").alias(conversation), "window", written.alias("text"), "n_context",
                          loss_spans(F.col("turns"), F.col("n_context")).alias("loss"))


def read_conversations(windows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Undo :func:`format_conversations`: the conversation, its ``turns`` (role and text, in order) and
    ``targets`` (the texts under the loss mask, in order)."""
    pieces = F.split("text", r"<\|end\|>")
    own = F.slice(pieces, F.col("n_context") + 1, F.size(pieces) - 1 - F.col("n_context"))

    def turn(piece: Column) -> Column:
        parts = F.split(piece, r"<\|text\|>")
        return F.struct(unescaped(F.substr(parts[0], F.lit(len(TURN) + 1))).alias("role"),
                        unescaped(parts[1]).alias("text"))

    targets = F.transform("loss", lambda s: unescaped(F.substr("text", s.start + 1, s.length)))
    read = windows.select(conversation, F.struct("window", F.transform(own, turn).alias("turns"),
                                                 targets.alias("targets")).alias("w"))
    whole = read.groupBy(conversation).agg(F.sort_array(F.collect_list("w")).alias("w"))
    return whole.select(conversation, F.flatten("w.turns").alias("turns"),
                        F.flatten("w.targets").alias("targets"))
