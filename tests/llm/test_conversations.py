import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from pingwise.llm.conversations import Blocks, repair_turns, summarize_repairs

SOUND = re.compile("(s?(ua)+)?")
INSERTS = [i for n in range(3) for i in itertools.product("ua", repeat=n)]


def every_repair(turns):
    """All repairs of a short conversation as ``cost, letters, role initials``; turns are ``initial, must go, unfinished``."""
    options = []
    for initial, must_go, unfinished in turns:
        extra = 3 if unfinished else 0
        options.append([(4, "D", "")] + ([] if must_go else [(extra, "K", initial), (3 + extra, "R", "u"), (3 + extra, "R", "a")]))
    for inserts in itertools.product(INSERTS, repeat=len(turns) + 1):
        for chosen in itertools.product(*options):
            roles = "".join(inserts[0]) + "".join(c[2] + "".join(i) for c, i in zip(chosen, inserts[1:]))
            if SOUND.fullmatch(roles):
                letters = "I" * len(inserts[0]) + "".join(c[1] + "I" * len(i) for c, i in zip(chosen, inserts[1:]))
                yield sum(c[0] for c in chosen) + 3 * sum(map(len, inserts)), letters, roles


def plain_faults(rows):
    """Fault of each ``role, text`` in order, found one after the other."""
    seen = set()
    for role, text in rows:
        end = text.strip(" \t\n\x0b\f\r")[-1:]
        yield "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))


def test_least_repair_equals_trying_all(spark):
    rng = random.Random(4)
    # turns invented for the test
    said = ["Yes.", "No!", "and then", "", " \t", "Why?"]
    rows = [(c, t, rng.choice(["user", "assistant", "system", "tool", "user", "assistant"]), rng.choice(said))
            for c in range(60) for t in range(rng.randint(1, 3))]
    edits = repair_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").repartition(3))
    got = {r["conversation"]: r for r in summarize_repairs(edits).collect()}
    assert len(got) == 60
    for c in range(60):
        turns = [(role, text) for conv, _, role, text in rows if conv == c]
        faults = list(plain_faults(turns))
        cost, letters, roles = min(every_repair([(r[0], f in ("blank", "duplicate"), f == "truncated") for (r, _), f in zip(turns, faults)]))
        assert (got[c]["cost"], got[c]["audit"]) == (cost, letters)
        assert [got[c][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        left, rest = [], iter(turns)
        for letter in letters:
            text = "" if letter == "I" else next(rest)[1]
            left += [] if letter == "D" else [text]
        names = {"s": "system", "u": "user", "a": "assistant"}
        whole = "\n".join(f"{names[i]}:{t}" for i, t in zip(roles, left, strict=True))
        assert got[c]["repaired_sha256"] == hashlib.sha256(whole.encode()).hexdigest()


def test_blocks_give_the_same_costs_wherever_they_are_cut():
    blocks, rng = Blocks(), random.Random(2)
    assert len(blocks.vectors) < 50
    for _ in range(200):
        turns = bytes(rng.randrange(9) for _ in range(rng.randrange(1, 40)))
        cut = rng.randrange(len(turns) + 1)
        first, vector = blocks.behind(turns[:cut])
        second, end = blocks.behind(turns[cut:], vector)
        assert (first + second, end) == blocks.behind(turns)


def test_one_long_conversation_among_odd_rows(spark):
    long = spark.range(30_000).select(F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
                                      F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                      F.concat("id", F.lit(".")).alias("text"), F.lit(0).alias("copy"))
    odd = spark.createDataFrame([(None, 1, "user", "Hello.", 7), (None, None, None, None, 7), (2, 5, "user", "A.", 7), (2, 5, "user", "A.", 7),
                                 (2, 9, "assistant", "x" * 3_000_000, 7), (3, None, "", "?", 7)], "conv_id long, turn long, role string, text string, copy int")
    edits = repair_turns(long.union(odd).repartition(5))
    got = {r["conversation"]: r for r in summarize_repairs(edits).collect()}
    assert got[1]["audit"] == "K" * 30_000 and got[1]["cost"] == got[1]["gaps"] == 0
    assert got[None]["audit"] == "DKI" and got[None]["blank"] == 1 and got[None]["illegal"] == 1
    assert got[2]["audit"] == "KDK" and got[2]["gaps"] == 3 and got[2]["cost"] == 7
    assert got[3]["audit"] == "D" and got[3]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert summarize_repairs(repair_turns(long.limit(0))).count() == 0
