r"""Conversations as training texts of a limited length.

Running sums of the turns' tokens cut a conversation, between turns, into windows
that fit the budget.  Every window starts with the conversation's system turn and
repeats the last turns before it as context; what is repeated carries no loss, so
each assistant turn is learned from exactly once.

The template is ``<|im_start|>role<|im_sep|>text<|im_end|>`` per turn.  Inside roles
and texts a backslash is put into every ``<|`` (``<\|``, and ``<\\|`` for ``<\|``), so no
text can end its turn or open another, and reading back restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Tokens that a turn's marks and role take.
TURN_MARKS = 4
#: Windows are filled within stretches of so many budgets, so that no long conversation is held as a whole.
STRETCH = 32


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def count_tokens(text: Column) -> Column:
    """Words, numbers and marks of a text: an estimate that needs no vocabulary."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")).cast("long")


def window_firsts(budget: int, room: Column) -> Column:
    """Index of the first turn of every window: each one takes all turns whose running sum still fits."""
    limit = lambda base: F.when(base == 0, F.lit(budget).cast("long")).otherwise(room)  # nothing is repeated in the first window
    opened = F.struct(F.lit(0).alias("at"), F.get("turns", F.lit(0)).start.alias("base"), F.array(F.lit(0)).alias("firsts"))

    def take(a: Column, turn: Column) -> Column:
        full = (turn.end - a.base > limit(a.base)) & (turn.start > a.base)
        return F.struct(
            (a.at + 1).alias("at"), F.when(full, turn.start).otherwise(a.base).alias("base"),
            F.when(full, F.concat(a.firsts, F.array(a.at))).otherwise(a.firsts).alias("firsts"))

    return F.aggregate("turns", opened, take, lambda a: a.firsts)


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Training texts of every conversation.

    ``turns`` needs conv_id, turn, role and text; null roles and texts are empty, turns
    with the same number follow each other in order of role and text, and repeated rows
    stay.  An empty table gives no rows; other columns are ignored.  Returns a row per window: conv_id, window
    (where it starts, in tokens), text, new_from (characters before its first new turn) and loss (start and length, in
    characters, of each text to learn from).  A window holds the system turn, at most ``history`` tokens of the
    turns before it and as many new turns as ``budget`` has room for, but one at least, however long.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cost = turns.withColumn("cost", count_tokens(F.col("text")) + TURN_MARKS)
    summed = (
        cost.withColumn("end", F.sum("cost").over(so_far))
        .withColumn("system_cost", F.first(F.when(F.col("role") == "system", F.col("cost")).otherwise(0)).over(so_far))
        .withColumn("start", F.col("end") - F.col("cost"))
    )
    stretches = summed.groupBy("conv_id", F.floor(F.col("start") / (STRETCH * budget)).alias("stretch")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "role", "text"))).alias("turns"), F.first("system_cost").alias("system_cost")
    )
    firsts = stretches.withColumn("firsts", window_firsts(budget, budget - history - F.col("system_cost")))
    count = lambda first, i: F.coalesce(F.get("firsts", i + 1), F.size("turns")) - first
    filled = firsts.select("conv_id", F.explode(F.transform("firsts", lambda first, i: F.slice("turns", first + 1, count(first, i)))).alias("new"))
    in_order = Window.partitionBy("conv_id").orderBy("window")
    opening = F.first(F.get("new", F.lit(0))).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    is_system = lambda t: (t.start == 0) & (t.role == "system")
    recent = F.filter("new", lambda t: (F.element_at("new", -1).end - t.start <= history) & ~is_system(t))
    windows = (
        filled.withColumn("window", F.get("new", F.lit(0)).start).withColumn("recent", recent)
        .withColumn("again", F.coalesce(F.lag("recent").over(in_order), F.array()))
        .withColumn("opening", opening)
    )
    head = F.when((F.col("window") > 0) & is_system(F.col("opening")), F.array("opening")).otherwise(F.array())
    part = lambda repeated: lambda t: F.struct(
        F.lit(repeated).alias("repeated"), (t.role == "assistant").alias("learned"),
        F.concat(F.lit(START), escape(t.role), F.lit(MIDDLE)).alias("before"), escape(t.text).alias("text"))
    parts = F.concat(F.transform(F.concat(head, "again"), part(True)), F.transform("new", part(False)))
    width = lambda p: F.length(p.before) + F.length(p.text) + len(END)
    empty = F.struct(F.lit(0).alias("at"), F.lit(0).alias("new_from"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    marks = F.aggregate("parts", empty, lambda a, p: F.struct(
        (a.at + width(p)).alias("at"),
        F.when(p.repeated, a.at + width(p)).otherwise(a.new_from).alias("new_from"),
        F.when(p.learned & ~p.repeated, F.concat(a.loss, F.array(F.struct((a.at + F.length(p.before)).alias("start"), F.length(p.text).alias("length"))))).otherwise(a.loss).alias("loss")))
    return windows.select("conv_id", "window", parts.alias("parts")).select(
        "conv_id", "window", F.array_join(F.transform("parts", lambda p: F.concat(p.before, p.text, F.lit(END))), "").alias("text"), marks.alias("marks"),
    ).select("conv_id", "window", "text", "marks.new_from", "marks.loss")


def read_windows(windows: DataFrame) -> DataFrame:
    """Turns and learned texts of every window, read back from its text and marks."""
    new = F.substring("text", F.col("new_from") + 1, F.length("text"))
    turns = F.transform(F.filter(F.split(new, r"<\|im_end\|>", -1), lambda t: t != ""), lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(START) + 1, F.length(t)), MIDDLE, 1)).alias("role"),
        unescape(F.substring_index(t, MIDDLE, -1)).alias("text")))
    learned = F.transform("loss", lambda s: unescape(F.substring("text", s.start + 1, s.length)))
    return windows.select("conv_id", "window", F.length("text").alias("n_chars"), turns.alias("turns"), learned.alias("learned"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and digest what was read by conversation."""
    read = read_windows(chat_windows(turns))
    by_turn = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    parts = read.select("conv_id", F.col("n_chars").cast("long"), F.struct("window", F.size("turns").alias("n"), F.array_join(by_turn, "").alias("turns"), F.array_join("learned", "").alias("learned")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("n_chars").alias("formatted_chars"))
    joined = lambda field: F.array_join(F.transform("parts", lambda p: p[field]), "")
    return whole.select(
        "conv_id", F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p.n).alias("n_turns"),
        F.sha2(joined("turns"), 256).alias("turns_sha256"), F.length(joined("learned")).cast("long").alias("loss_chars"),
        F.sha2(joined("learned"), 256).alias("loss_sha256"), "formatted_chars",
    )
