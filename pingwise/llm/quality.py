"""Document quality rules whose limits adapt to each language and source.

Every measure's distribution is held as a quantile sketch: counts of rows per bucket, each bucket
two percent wider than the one before. Sketches of parts merge by adding counts, in
any order with the same result. A group's limit lies a fixed number of spreads above its
median, where the spread is taken below the median, which unwanted documents hardly
move. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingwise.session import store_rows

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words in a window; a window found twice in a text marks its words as repeated.
WINDOW = 5
#: Fewest words, and most repeated words in a hundred, for any language.
MIN_WORDS, MAX_REPEATED = 10, 20
#: Measures per word or letter with an adaptive upper limit, and what a single document may exceed it by in total.
MEASURES = {"marks_per_word": ("n_marks", "n_words", 10), "capitals_per_letter": ("n_capitals", "n_letters", 10),
            "letters_per_word": ("n_letters", "n_words", 20)}
#: The limit is the median plus so many times the distance from the tenth percentile to the median.
SPREADS = 8
#: Rows of its language that every group's sketch is blended with, and of all documents every language's; so limits change little by little as a
#: group grows. Counts are kept in parts of a row.
BLENDED_ROWS, _PARTS = 100, 1_000_000
#: Groups whose limits every task may hold.
BROADCAST_GROUPS = 100_000
_GROWTH, _SMALLEST = math.log(1.02), 1e-3


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Store each document's other columns with its text's counts and ``base_failed``.

    A null text counts as empty. Existing columns of the new names are replaced. The result is a stored
    table, since the counts are dear and :func:`judge` reads them several times.

    ``n_dup_lines`` counts lines with a word that equal an earlier line; ``n_repeat_words`` the words
    covered by windows of five words that occur twice or more, the first one included.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(t, F.lit(SPACES))
    lines = F.filter(F.split(t, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")

    def count(removed: str) -> Column:
        return F.char_length(t) - F.char_length(F.regexp_replace(t, removed, ""))

    df = docs.withColumns({
        "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")),
        "n_symbols": F.char_length(t) - F.char_length(F.translate(t, SYMBOLS, "")),
        "n_letters": count(r"\p{L}+"), "n_capitals": count(r"\p{Lu}+"), "_n_spaces": count(r"\s+"),
        "word_chars": F.char_length(F.translate(t, SPACES, "")), "_lines": lines, "_n_chars": F.char_length(t)})
    df = df.withColumns({
        "n_words": F.size("_words"), "n_marks": F.col("_n_chars") - F.col("n_letters") - F.col("_n_spaces"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "_windows": F.when(F.size("_words") > WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("_words") - WINDOW),
            lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW)))))})
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    df = df.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter("_sorted", lambda x, k: F.coalesce(x["h"] == F.get("_sorted", k - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get("_sorted", k + 1)["h"], F.lit(False)))
    df = df.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    new = F.transform("_starts", lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - s, F.lit(WINDOW))))
    df = df.withColumn("n_repeat_words", F.coalesce(F.aggregate(new, F.lit(0), lambda a, b: a + b), F.lit(0)))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals", "n_marks"]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    taken = {"base_failed", text.lower(), *counts}
    return store_rows(df.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken),
                                *(F.col(c).cast("long").alias(c) for c in counts), failed.alias("base_failed")), "quality")


def sketches(measured: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per bucket of each measure and group, over the rows that passed the fixed rules."""
    def bucket(part: str, whole: str) -> Column:
        share = F.col(part) / F.greatest(F.col(whole), F.lit(1))
        return F.round(F.log(share + _SMALLEST) / _GROWTH).cast("int")
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("measure"), bucket(part, whole).alias("bucket"))
                               for name, (part, whole, _) in MEASURES.items())))
    return (measured.filter(~F.col("base_failed")).select(*keys, each.alias("m")).select(*keys, "m.*")
            .groupBy(*keys, "measure", "bucket").agg(F.count(F.lit(1)).alias("n")))


def blend(own: DataFrame, keys: list[str], wider: DataFrame, wider_keys: list[str]) -> DataFrame:
    """``own`` sketches of groups, each with ``BLENDED_ROWS`` rows added that are spread like those of the ``wider`` group it is in."""
    group = Window.partitionBy(*wider_keys, "measure")
    # as a double, since counts in parts of a row times the parts would leave the range of a long
    spread = wider.withColumn("n", F.round(F.col("n").cast("double") * (BLENDED_ROWS * _PARTS) / F.sum("n").over(group)).cast("long"))
    added = own.select(*keys, "measure").distinct().join(spread.select(*wider_keys, "measure", "bucket", "n"), [*wider_keys, "measure"])
    both = own.withColumn("n", F.col("n") * _PARTS).unionByName(added.select(*keys, "measure", "bucket", "n"))
    return both.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))


def limits(merged: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group with a map from measure to its upper limit."""
    group = Window.partitionBy(*keys, "measure")
    placed = merged.withColumns({"below": F.sum("n").over(group.orderBy("bucket")), "total": F.sum("n").over(group)})

    def quantile(tenths: int) -> Column:
        return F.exp(F.min(F.when(10 * F.col("below") >= tenths * F.col("total"), F.col("bucket"))) * _GROWTH) - _SMALLEST

    fences = placed.groupBy(*keys, "measure").agg(quantile(5).alias("mid"), quantile(1).alias("low"))
    limit = F.struct("measure", (F.col("mid") + SPREADS * (F.col("mid") - F.col("low"))).alias("limit"))
    return fences.groupBy(*keys).agg(F.map_from_entries(F.collect_list(limit)).alias("limits"))  # three entries


def judge(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``kept``: whether a measured row passes the fixed rules and its group's limits.

    A null language or source is a group like any other. Groups of every size are treated alike.
    """
    # a sign before each value keeps null apart from every text
    keyed = measured.withColumns({"_lang": F.coalesce(F.concat(F.lit("="), F.col(lang)), F.lit("")),
                                  "_source": F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))})
    own = store_rows(sketches(keyed, ["_lang", "_source"]), "sketches")
    languages = own.groupBy("_lang", "measure", "bucket").agg(F.sum("n").alias("n"))
    everything = own.groupBy("measure", "bucket").agg(F.sum("n").alias("n"))
    languages = blend(languages, ["_lang"], everything, [])
    found = store_rows(limits(blend(own, ["_lang", "_source"], languages, ["_lang"]), ["_lang", "_source"]), "limits")
    if found.count() <= BROADCAST_GROUPS:
        found = F.broadcast(found)
    df = keyed.join(found.withColumnRenamed("limits", "_limits"), ["_lang", "_source"], "left")
    passes = F.lit(True)
    for name, (part, whole, slack) in MEASURES.items():
        most = F.col("_limits")[name] * F.col(whole) + slack
        passes = passes & F.coalesce(F.col(part) <= most, F.lit(True))
    kept = (~F.col("base_failed") & passes).alias("kept")
    return df.select(*(measured[f"`{c}`"] for c in measured.columns if c.lower() != "kept"), kept)
