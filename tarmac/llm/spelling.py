"""Spelling variants: words that differ by one letter, grouped under their most common form.

All words form a trie, kept as a table of edges.  A search state says how far a word has been
read, which trie node that led to, and that one edit has been spent on the way.  Every state
moves on by joining the edge table, one letter a step, and states whose next
letter no edge offers end there; those that reach the end of a word have found a
neighbour.  The edit of two neighbours lies in the second half of the word or, read
backwards, in the second half of the reversed word.  So the trie holds each word in both
directions, edits are tried in second halves only, and the crowded nodes at the top of the
trie are never searched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.components import reliable_checkpoint

#: Runs of letters, once A-Z is in lower case.
LETTERS = r"[a-zÀ-ÿ]+"
#: Words up to this length are searched in the trie, which takes a step for each letter.
LONGEST_IN_TRIE = 40
#: A step sends states to all tasks up to this number, and shuffles them beyond it.
BROADCAST_STATES = 50_000

_END = "\n"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """The runs of letters in ``text``, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))


def _letter(at: Column | int) -> Column:
    return F.substring("text", at, F.lit(1))


def _directions(words: DataFrame) -> DataFrame:
    """``text``: every word forwards and backwards, with a mark at each end."""
    return words.select(F.explode(F.array(
        F.concat(F.lit(">"), "word", F.lit(_END)),
        F.concat(F.lit("<"), F.reverse("word"), F.lit(_END)))).alias("text"))


def trie_edges(words: DataFrame, least_letters: int) -> DataFrame:
    """``node, letter, follows``: edges of the trie of ``word``, read in both directions.

    A node is named by the letters that lead to it; ``follows`` has the letters that
    come after this one.  Nodes above the half of the shortest word are left out."""
    at = F.col("at")
    return _directions(words) \
        .withColumn("at", F.explode(F.sequence(F.lit(least_letters // 2 + 2), F.length("text")))) \
        .select(F.substring("text", F.lit(1), at - 1).alias("node"), _letter(at).alias("letter"),
                _letter(at + 1).alias("next")) \
        .groupBy("node", "letter").agg(F.array_join(F.collect_set("next"), "").alias("follows"))


def _first_edits(words: DataFrame, edges: DataFrame) -> DataFrame:
    """``text, at, node``: all states after one edit in the second half of a text."""
    half = F.floor((F.length("text") - 2) / 2).cast("int") + 2
    states = _directions(words).withColumn("at", F.explode(F.sequence(half, F.length("text")))) \
        .withColumn("node", F.substring("text", F.lit(1), F.col("at") - 1))
    at, letter, follows = F.col("at"), F.col("letter"), F.col("follows")
    inside, more = _letter(at) != _END, letter != _END
    child = F.concat("node", "letter")
    replaced = inside & more & (letter != _letter(at)) & F.contains(follows, _letter(at + 1))
    added = more & F.contains(follows, _letter(at))
    left_out = inside & (letter == _letter(at + 1)) & (~more | F.contains(follows, _letter(at + 2)))
    steps = F.array(F.when(replaced, at + 1), F.when(added, at), F.when(left_out, at + 2))
    return states.join(edges, "node").select("text", F.explode(F.array_compact(steps)).alias("at"),
                                             child.alias("node"))


def _read_on(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Move each state on by the next letter of its text."""
    at = F.col("at")
    return states.withColumn("letter", _letter(at)).join(edges, ["node", "letter"]) \
        .where((F.col("letter") == _END) | F.contains("follows", _letter(at + 1))) \
        .select("text", (at + 1).alias("at"), F.concat("node", "letter").alias("node"))


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Neighbours of long words: both begin or end with the same half of the shorter one."""
    halves = (F.floor(size / 2).cast("int") for size in (F.length("word"), F.length("word") - 1))
    keyed = words.withColumn("half", F.explode(F.array_distinct(F.array(*halves)))).select("word", F.explode(F.array(
        F.concat(F.lit(">"), F.substring("word", F.lit(1), F.col("half"))),
        F.concat(F.lit("<"), F.substring("word", -F.col("half"), F.col("half"))))).alias("key"))
    return keyed.join(keyed.withColumnRenamed("word", "near"), "key") \
        .where(F.levenshtein("word", "near", 1) == 1).select("word", "near")


def neighbours(words: DataFrame, least_letters: int) -> DataFrame:
    """``word, near``: all pairs, in both orders, that differ by exactly one added, missing or
    replaced letter.  ``words`` has distinct words of at least ``least_letters`` letters
    and no line breaks."""
    short = words.where(F.length("word") <= LONGEST_IN_TRIE)
    edges = reliable_checkpoint(trie_edges(short, least_letters))
    states = reliable_checkpoint(_first_edits(short, edges))
    read = F.endswith(F.col("node"), F.lit(_END))
    found = [states.where(read)]
    while True:
        states = states.where(~read)
        count = states.count()
        if not count:
            break
        states = reliable_checkpoint(_read_on(
            F.broadcast(states) if count <= BROADCAST_STATES else states, edges))
        found.append(states.where(read))
    word, near = (F.expr(f"substring({name}, 2, length({name}) - 2)") for name in ("text", "node"))
    forwards = F.startswith(F.col("text"), F.lit(">"))
    pairs = reduce(DataFrame.union, found).select(
        *(F.when(forwards, text).otherwise(F.reverse(text)).alias(name)
          for name, text in (("word", word), ("near", near))))
    long = _long_neighbours(words.where(F.length("word") >= LONGEST_IN_TRIE))
    return pairs.union(long).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``word, form`` ends.  Forms never lead in a circle."""
    roots = reliable_checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = reliable_checkpoint(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame, least_letters: int = 6, least_uses: int = 5,
                      times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the words in column ``word``, one use a row.

    Words of at least ``least_letters`` letters with at least ``least_uses`` uses count.
    ``n`` is a word's number of uses and ``n_near`` how many others are one letter
    away.  ``form`` is the most used of these (of equals the first in code-point order), if
    it has at least ``times`` the word's uses, else NULL; ``root`` is where
    following the forms ends.  Missing words are ignored; an empty table gives no rows.
    """
    counts = reliable_checkpoint(
        words.where(F.length("word") >= least_letters).groupBy("word")
        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_uses))
    pairs = neighbours(counts.select("word"), least_letters)
    best = pairs.join(counts.toDF("near", "near_n"), "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
        .alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    rows = reliable_checkpoint(counts.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")))
    roots = follow_forms(rows.where("form IS NOT NULL"))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
