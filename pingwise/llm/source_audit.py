"""How far the sources of each language differ in the words they use, and which words set a source apart.

Terms are counted a batch of texts at a time in numpy. A short term is packed into one or two 64-bit words, which a radix sort
brings together so that runs can be counted; longer terms are sorted as bytes, in buckets by length. Spark adds up the
counts. All shares are whole billionths, so results do not depend on the order of anything.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingwise.session import store_rows

#: Documents of a language that a term must occur in to count.
MIN_DOCUMENTS = 10
#: Terms listed for each source.
TOP_TERMS = 10
#: Bytes of text counted at once, and rows and table cells compared at once.
TEXT_BYTES, BLOCK_ROWS, CELLS = 4 << 20, 100_000, 1_000_000

# letters in lower case and all bytes of characters beyond ASCII stand for themselves, any other byte is 0 and ends a term
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 0
for _c in range(ord("a"), ord("z") + 1):
    _FOLD[_c] = _FOLD[_c - 32] = _c


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """Stable order of rows by one or more 64-bit words, most significant word first; sorts 16 bits at a time."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def count_terms(texts: pa.Array, group: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """``group, term, occurrences, documents`` for each term of each group; texts of a group are neighbours."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset)
    first, last = int(offsets[0]), int(offsets[-1])
    if last == first:
        return group[:0], pa.array([], pa.string()), offsets[:0], offsets[:0]
    folded = np.zeros(last - first + 8, np.uint8)  # the tail lets a word be read anywhere
    folded[:-8] = _FOLD[np.frombuffer(texts.buffers()[2], np.uint8, last - first, first)]
    edges = offsets - first
    inside = folded != 0
    begins, ends = inside[:-8].copy(), inside[:-8].copy()
    begins[1:] &= ~inside[:-9]
    ends[:-1] &= ~inside[1:-8]
    at = edges[edges < last - first]
    begins[at] = inside[at]  # a text's first and last bytes border on no other text
    at = edges[edges > 0] - 1
    ends[at] = inside[at]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    doc = np.searchsorted(edges, start, "right") - 1

    width = -(-(stop - start) // 8)  # in words
    bucket = np.where(width <= 2, width, 1 << np.ceil(np.log2(np.maximum(width, 1))).astype(np.int64))
    eight = np.ndarray(last - first + 1, ">u8", folded, strides=(1,))
    heads, occurrences, documents = [], [], []
    for b in np.unique(bucket).tolist():
        rows = np.flatnonzero(bucket == b)
        words = []
        for k in range(b):
            left = np.clip(stop[rows] - start[rows] - 8 * k, 0, 8)  # bytes of the term in this word
            word = eight[np.minimum(start[rows] + 8 * k, last - first)].astype(np.uint64)
            drop = ((8 - left) * 8).astype(np.uint64)
            words.append(np.where(left > 0, word >> drop << drop, 0) if k else word >> drop << drop)
        if b <= 2:
            order = radix_order(words)
        else:
            order = np.argsort(np.stack(words, 1).astype(">u8").view(f"S{8 * b}").ravel(), kind="stable")
        docs = doc[rows[order]]
        new = np.ones(len(order), bool)
        new[1:] = group[docs[1:]] != group[docs[:-1]]
        for word in words:
            new[1:] |= word[order[1:]] != word[order[:-1]]
        new_doc = new.copy()
        new_doc[1:] |= docs[1:] != docs[:-1]
        runs = np.flatnonzero(new)
        heads.append(rows[order[runs]])
        occurrences.append(np.diff(runs, append=len(order)))
        documents.append(np.add.reduceat(new_doc.astype(np.int64), runs))
    heads = np.concatenate(heads) if heads else start[:0]
    # terms and the gaps between them take turns in one Arrow array
    borders = np.stack([start, stop], 1).astype(np.int32).ravel()
    spans = pa.Array.from_buffers(pa.string(), max(0, len(borders) - 1), [None, pa.py_buffer(borders), pa.py_buffer(folded)])
    none = start[:0]
    return (group[doc[heads]], spans.take(pa.array(2 * heads)), np.concatenate(occurrences or [none]), np.concatenate(documents or [none]))


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang, source, term, n, docs``: how often each term occurs and in how many documents.

    A term is a run of ASCII letters and characters beyond ASCII, of any length; only A-Z are put in lower case. Nulls read as empty.
    """
    def run(batches):
        for batch in batches:
            pairs = pa.StructArray.from_arrays(batch.columns[:2], ["lang", "source"]).to_pandas().map(lambda p: (p["lang"], p["source"]))
            names = sorted(set(pairs))
            number = {p: k for k, p in enumerate(names)}
            group = np.array([number[p] for p in pairs], np.int64)
            order = np.argsort(group, kind="stable")
            texts, group = batch.column(2).take(pa.array(order)), group[order]
            sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)).astype(np.int64)
            part = np.cumsum(sizes) // TEXT_BYTES
            cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                found, terms, n, documents = count_terms(texts[a:b], group[a:b])
                if len(found):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([p[k] for p in names]).take(pa.array(found)) for k in (0, 1)]
                        + [terms, pa.array(n, pa.int64()), pa.array(documents, pa.int64())], names=["lang", "source", "term", "n", "docs"])

    filled = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for n, c in (("lang", lang), ("source", source), ("text", text))))
    found = filled.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, at least 1; decimals hold what no long could."""
    exact = [c.cast("decimal(20,0)") for c in (n + 2, total + 2 * terms)]
    return F.call_function("div", F.lit(10**9).cast("decimal(10,0)") * exact[0], exact[1]) + 1


def _divergence(p, q):
    return (p - q) * (p - q) // (p + q)


def compare_sources(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, other, value`` for every two sources of a language: the divergence summed over all terms.

    Terms are dealt to blocks of bounded size. A block holds the shares of all its terms in all sources of a language and adds up
    each pair's divergence; the blocks' sums are added by Spark. ``groups`` has a source's share of absent terms as ``absent``.
    """
    blocks = -(-counts.count() // BLOCK_ROWS) or 1

    def compare(key, found: pa.Table, sources: pa.Table) -> pa.Table:
        names, absent = sources["source"].to_pylist(), sources["absent"].to_numpy()
        place = {s: k for k, s in enumerate(names)}
        row = np.array([place[s] for s in found["source"].to_pylist()], np.int64)
        term = np.unique(found["term"].to_numpy(), return_inverse=True)[1] if len(found) else row
        share, total = found["share"].to_numpy(), np.zeros((len(names), len(names)), np.int64)
        order = np.argsort(term, kind="stable")
        step, terms = max(1, CELLS // len(names)), int(term.max(initial=-1)) + 1
        for low in range(0, terms, step):
            some = order[slice(*np.searchsorted(term[order], (low, low + step)))]
            table = np.repeat(absent[:, None], min(step, terms - low), 1)
            table[row[some], term[some] - low] = share[some]
            for k in range(len(names) - 1):
                total[k, k + 1:] += _divergence(table[k], table[k + 1:]).sum(1)
        a, b = np.triu_indices(len(names), 1)
        return pa.table({"lang": pa.array([key[0].as_py()] * len(a), pa.string()), "a": pa.array([names[k] for k in a], pa.string()),
                         "b": pa.array([names[k] for k in b], pa.string()), "value": total[a, b]})

    dealt = counts.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
    everywhere = groups.select("lang", "source", "absent", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"))
    sums = (dealt.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block"))
            .applyInArrow(compare, "lang string, a string, b string, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("other")), F.struct(F.col("b").alias("source"), F.col("a").alias("other"))))
    return sums.select("lang", both.alias("p"), "value").select("lang", "p.*", "value")


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source that occur, however few documents they have.

    Part ``pair`` ranks the language's other sources by how far their words differ from this source's; part ``term`` lists
    the terms that this source uses more than its language does, the most telling ones first. Only terms in ``min_documents`` or more documents of the
    language count. Ties go to the smaller item. A null language, source or text is an empty one; repeated rows count each time; an empty table gives no rows.
    """
    per_term = Window.partitionBy("lang", "term")  # at most one row for each source
    counts = (term_counts(docs, text, lang, source)
              .withColumns({"lang_docs": F.sum("docs").over(per_term), "lang_n": F.sum("n").over(per_term)})
              .filter(F.col("lang_docs") >= min_documents).drop("docs", "lang_docs"))
    counts = store_rows(counts, "term_counts")
    languages = counts.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    occurring = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for n, c in (("lang", lang), ("source", source)))).distinct()
    groups = (occurring.join(totals, ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0))
    # a language without terms has no shares
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)
    groups = store_rows(groups.withColumn("absent", absent), "sources")
    shares = counts.join(groups, ["lang", "source"]).withColumns({
        "share": _share(F.col("n"), F.col("total"), F.col("terms")), "lang_share": _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))})

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(best).alias("rank"))

    p, q = F.col("share"), F.col("lang_share")
    telling = shares.filter(p > q).select("lang", "source", F.col("term").alias("item"), F.call_function("div", (p - q) * (p - q), p + q).alias("value"))
    pairs = compare_sources(shares, groups).withColumnRenamed("other", "item")
    return ranked(pairs, "pair").union(ranked(telling, "term").filter(F.col("rank") <= top_terms))
