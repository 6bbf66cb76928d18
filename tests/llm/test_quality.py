"""Counts equal a plain implementation; adaptive limits separate invented junk from prose."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from pingwise.llm import jobs, quality


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    at = {}
    for i in range(len(words) - 4):
        at.setdefault(tuple(words[i:i + 5]), []).append(i)
    repeated = {i + k for v in at.values() if len(v) > 1 for i in v for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_counts_of_odd_and_stored_texts(spark, odd_docs, no_docs, sf0001):
    docs = odd_docs.select("doc_id", "text", "kept").unionByName(jobs._documents(spark, sf0001, "doc_id", "text").withColumn("kept", F.lit(1)))
    for r in quality.measure(docs.withColumn("copy", F.col("text"))).collect():
        got = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert got == plain(r["copy"]), r["copy"][:80]
        assert r["base_failed"] == (got[0] < 10 or 100 * got[4] > 20 * got[0])
    judged = quality.judge(quality.measure(odd_docs).withColumn("source", F.lit(None).cast("string")))
    assert judged.count() == odd_docs.count() and judged.filter("kept is null").count() == 0
    assert quality.judge(quality.measure(no_docs.withColumn("source", F.lit("a")))).count() == 0


def test_limits_follow_each_source(spark):
    """In one source marks are normal, in the other they are not; the texts are invented."""
    prose = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.substring(F.md5(F.concat("id", i)), 1, 6)))
    plain_, marked = F.regexp_replace(prose, "[0-9]", "q"), F.regexp_replace(prose, "[0-9]", "-")
    docs = spark.range(4000).select("id", F.lit("en").alias("lang"), F.when(F.col("id") % 2 == 0, "log").otherwise("book").alias("source"),
                                    F.when((F.col("id") % 2 == 0) | (F.col("id") % 10 == 1), marked).otherwise(plain_).alias("text"))
    wrong = quality.judge(quality.measure(docs)).filter(F.col("kept") == ((F.col("id") % 10 == 1) & (F.col("source") == "book")))
    assert wrong.count() == 0


def half_up(x):
    return int(math.copysign(math.floor(abs(x) + 0.5), x))


def plain_verdicts(rows):
    """``kept`` of measured rows, found with one dictionary per group."""
    own = {}
    for r in rows:
        if not r["base_failed"]:
            for name, (part, whole, _) in quality.MEASURES.items():
                bucket = half_up(math.log(r[part] / max(r[whole], 1) + 1e-3) / math.log(1.02))
                for group in ((), (r["lang"],), (r["lang"], r["source"])):
                    own.setdefault((group, name), Counter())[bucket] += 1

    def blended(group, name):
        counts = Counter({b: n * 1_000_000 for b, n in own[group, name].items()})
        if group:
            wider = blended(group[:-1], name)
            counts.update({b: half_up(n * 100_000_000 / sum(wider.values())) for b, n in wider.items()})
        return counts

    def quantile(counts, tenths):
        below = 0
        for bucket in sorted(counts):
            below += counts[bucket]
            if 10 * below >= tenths * sum(counts.values()):
                return math.exp(bucket * math.log(1.02)) - 1e-3

    found = {}
    for group, name in own:
        if len(group) == 2:
            counts = blended(group, name)
            mid, low = quantile(counts, 5), quantile(counts, 1)
            found[group, name] = mid + 8 * (mid - low)
    return {r["doc_id"]: not r["base_failed"] and all(r[part] <= found[(r["lang"], r["source"]), name] * r[whole] + slack
                                                      for name, (part, whole, slack) in quality.MEASURES.items()) for r in rows}


def test_verdicts_equal_a_plain_version_at_every_size(spark, sf001):
    measured = quality.measure(jobs._documents(spark, sf001, "doc_id", "text", "lang", "source"))
    for size in (1, 99, 100, 101, 1000):
        some = measured.orderBy(F.hash("doc_id"), "doc_id").limit(size).cache()
        got = {r["doc_id"]: r["kept"] for r in quality.judge(some).collect()}
        assert got == plain_verdicts(some.collect())
        some.unpersist()
    assert 0.5 < sum(got.values()) / len(got) < 1


def test_groups_of_any_size_are_blended(spark):
    """A language with a trillion rows, counted in parts of a row like the groups that were blended before."""
    rows = 10 ** 12 * quality._PARTS
    wider = spark.createDataFrame([("=en", "marks_per_word", 1, 3 * rows), ("=en", "marks_per_word", 2, rows)], "_lang string, measure string, bucket int, n long")
    own = spark.createDataFrame([("=en", "=web", "marks_per_word", 2, 7)], "_lang string, _source string, measure string, bucket int, n long")
    got = {r["bucket"]: r["n"] for r in quality.blend(own, ["_lang", "_source"], wider, ["_lang"]).collect()}
    assert got == {1: 75 * quality._PARTS, 2: 32 * quality._PARTS}
