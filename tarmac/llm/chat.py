"""Chat conversations as windows of text with a loss mask.

A conversation longer than the token budget is cut at turn boundaries.  Every
window opens with the system turn and the last few turns of the window before;
these repeats carry no loss, so each assistant text is learnt once.

Turns are written as ``<|start|>role<|message|>text<|end|>``.  Control strings
inside a role or text get a backslash after their first character, and
backslashes are doubled, so :func:`unescape` restores the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: Beginnings of strings that this or other common chat templates give a meaning.
CONTROL = r"(<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\]))"


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def word_tokens(text: Column) -> Column:
    """Estimated tokens of a text: its words and punctuation marks."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"))


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 256,
                   count_tokens=word_tokens) -> DataFrame:
    """One row per window of ``conv_id, turn, role, text``.

    Returns ``conv_id``, ``window`` (from 0), ``text``, ``turns``, ``repeated_turns`` (the first
    turns, seen before), ``tokens`` and ``loss``: ``start`` (from 1) and ``length`` in
    ``text`` of what is to be learnt, the assistant texts that are new.

    Prefix sums of turn tokens place the cuts: a window takes the turns that start
    in its stretch of half the free budget, so it stays within ``budget`` unless one turn
    is longer than that half; turns are never cut.  A NULL role or text counts as empty.
    Turns with equal numbers follow by role and text, repeated rows are repeated
    turns, and rows without ``conv_id`` are one conversation.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", (count_tokens(F.col("text")) + 4).cast("long"))
    conversation = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = conversation.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("place", F.row_number().over(conversation)) \
        .withColumn("end", F.sum("tokens").over(so_far)) \
        .withColumn("system", F.first(F.when(F.col("role") == "system", F.col("tokens"))
                                      .otherwise(0)).over(so_far))
    stretch = F.greatest(F.floor((budget - history - F.col("system")) / 2), F.lit(1))
    rows = rows.withColumn("cell", F.floor(
        F.greatest(F.col("end") - F.col("tokens") - F.col("system"), F.lit(0)) / stretch))
    new_cell = F.col("cell") != F.lag("cell").over(conversation)
    rows = rows.withColumn("cut", F.coalesce(new_cell, F.lit(False)).cast("int")) \
        .withColumn("window", F.sum("cut").over(so_far).cast("int")) \
        .withColumn("window_end", F.max("end").over(Window.partitionBy("conv_id", "window"))) \
        .withColumn("last", F.max("window").over(Window.partitionBy("conv_id")))

    own = F.col("window")
    is_system = (F.col("place") == 1) & (F.col("role") == "system")
    is_history = F.col("window_end") - F.col("end") + F.col("tokens") <= history
    shown = F.when(is_system, F.sequence(F.lit(0), F.col("last"))) \
        .when(is_history & (own < F.col("last")), F.array(own, own + 1)).otherwise(F.array(own))
    lead = F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE))
    parts = rows.select(
        "conv_id", "place", "role", "tokens", own.alias("first"), F.explode(shown).alias("window"),
        F.length(lead).alias("lead"), F.length(escape(F.col("text"))).alias("length"),
        F.concat(lead, escape(F.col("text")), F.lit(END)).alias("part"))
    inside = Window.partitionBy("conv_id", "window").orderBy("place")
    parts = parts.withColumn("repeated", F.col("first") != F.col("window")).withColumn(
        "start", F.sum(F.length("part")).over(inside) - F.length("part") + F.col("lead") + 1)
    learnt = F.when((F.col("role") == "assistant") & ~F.col("repeated"),
                    F.struct(F.col("start").cast("int").alias("start"), "length"))
    return parts.groupBy("conv_id", "window").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "part"))),
                                 lambda p: p["part"]), "").alias("text"),
        F.count(F.lit(1)).cast("int").alias("turns"),
        F.count_if("repeated").cast("int").alias("repeated_turns"),
        F.sum("tokens").alias("tokens"),
        F.array_sort(F.collect_list(learnt)).alias("loss"))


def read_turns(windows: DataFrame) -> DataFrame:
    """Add ``new_turns`` (``role, text`` as they were) and ``learnt`` (texts under the mask),
    both read from the formatted text."""
    parts = F.split("text", r"\Q" + END + r"\E")
    new = F.slice(parts, F.col("repeated_turns") + 1, F.col("turns") - F.col("repeated_turns"))

    def turn(part: Column) -> Column:
        halves = F.split(part, r"\Q" + MESSAGE + r"\E")
        return F.struct(unescape(F.substring(halves[0], len(START) + 1, 2 ** 31 - 1)).alias("role"),
                        unescape(halves[1]).alias("text"))

    return windows.withColumns({
        "new_turns": F.transform(new, turn),
        "learnt": F.transform("loss", lambda span: unescape(
            F.col("text").substr(span["start"], span["length"])))})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return counts and digests of what can be read back."""
    said = F.array_join(F.transform(
        "new_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    windows = read_turns(format_windows(turns)).select(
        "conv_id", F.size("new_turns").alias("n"), F.length("text").alias("chars"),
        F.struct("window", said.alias("said"), F.array_join("learnt", "").alias("learnt"))
        .alias("part"))
    whole = windows.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list("part")).alias("parts"))
    learnt = F.array_join(F.transform("parts", lambda p: p["learnt"]), "")
    return whole.select(
        "conv_id", "n_turns",
        F.sha2(F.array_join(F.transform("parts", lambda p: p["said"]), "").cast("binary"), 256)
        .alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
