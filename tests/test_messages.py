"""Message keys, templates, stickiness and the reuse fold."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pingwise.operators import messages
from pingwise.schemas import MESSAGE_REQUESTS
from pingwise.session import scratch_path
from pingwise.sources.tables import read_table

T0 = dt.datetime(2026, 10, 1)


def _requests(spark, rows):
    # Made-up requests: (id, hours after T0, user, shop, age, profession, interests, name, category).
    data = [(i, T0 + dt.timedelta(hours=h), u, s, (a, p, it), (n, c, "")) for i, h, u, s, a, p, it, n, c in rows]
    return spark.createDataFrame(data, MESSAGE_REQUESTS)


def test_segment_key_example(spark):
    r = _requests(spark, [(1, 0, 1, 1, 30, "Ingegnere", "tecnologia, viaggi, cucina", "Caffè Milano", "bar")])
    assert messages.message_segments(r).first().segment_key == "8cfc46959a1dd073cf478caa71f15fb2"


def test_segment_key_ignores_interest_order_case_and_blanks(spark):
    r = _requests(spark, [(1, 0, 1, 1, 31, "Ingegnere", " Viaggi,tecnologia , ,cucina", "Caffè Milano", "BAR"),
                          (2, 0, 1, 1, 34, "ingegnere", "cucina,tecnologia,viaggi", "caffè milano", "bar"),
                          (3, 0, 1, 1, None, None, None, None, None)])
    keys = {x.request_id: x.segment_key for x in messages.message_segments(r).collect()}
    assert keys[1] == keys[2] and keys[3] != keys[1]


def test_reuse_lifetimes(spark):
    rows = [(i + 1, h, 1, 1, 30, "x", "a", "Shop", "elettronica") for i, h in enumerate([0, 20, 24, 25])]
    rows += [(10 + i, h, 1, 2, 30, "x", "a", "Trattoria", "ristorante") for i, h in enumerate([0, 47, 48, 49])]
    got = {r.request_id: r.status for r in messages.message_reuse(_requests(spark, rows)).collect()}
    assert [got[i] for i in (1, 2, 3, 4)] == ["generated", "reused", "reused", "generated"]
    assert [got[i] for i in (10, 11, 12, 13)] == ["generated", "reused", "reused", "generated"]


def _fold(pdf):
    out = {}
    for key, g in pdf.sort_values(["segment_key", "request_time", "request_id"]).groupby("segment_key", sort=False):
        gen = None
        for r in g.itertuples():
            if gen is None or r.request_time > gen + pd.Timedelta(hours=r.ttl):
                gen = r.request_time
                out[r.request_id] = ("generated", gen)
            else:
                out[r.request_id] = ("reused", gen)
    return out


@pytest.mark.parametrize("chunk_days", [7, 1])
def test_reuse_matches_a_sequential_fold(spark, sf001, chunk_days):
    # One-day chunks put many chunk borders inside live messages, so the carry correction is exercised.
    req = read_table(spark, sf001, "message_requests")
    pdf = req.select("request_id", "request_time", messages.segment_key().alias("segment_key"),
                     messages.ttl_hours().alias("ttl")).toPandas()
    want = _fold(pdf)
    marked = messages.message_reuse(req, chunk_days=chunk_days)
    got = {r.request_id: (r.status, pd.Timestamp(r.generated_at)) for r in marked.collect()}
    assert got == want


def test_reuse_carries_a_live_message_across_chunks(spark):
    # Requests every 20 hours: with one-day chunks each chunk would start fresh without the carry.
    rows = [(i + 1, 20 * i, 1, 1, 30, "x", "a", "Shop", "elettronica") for i in range(8)]
    got = messages.message_reuse(_requests(spark, rows), chunk_days=1).orderBy("request_id").collect()
    assert [r.status for r in got] == ["generated", "reused", "generated", "reused", "generated", "reused",
                                       "generated", "reused"]


def test_sticky_first_request_and_null_shop(spark):
    rows = [(1, 0, 1, 5, 30, "x", "a", "S", "bar"), (2, 1, 1, 5, 30, "x", "a", "S", "bar"),
            (3, 2, 1, None, 30, "x", "a", "S", "bar"), (4, 3, 1, None, 30, "x", "a", "S", "bar"),
            (5, 0, 2, 5, 30, "x", "a", "S", "bar")]
    got = {r.request_id: (r.first_request_id, r.sticky) for r in messages.sticky_messages(_requests(spark, rows)).collect()}
    assert got == {1: (1, False), 2: (1, True), 3: (3, False), 4: (3, True), 5: (5, False)}


def test_service_laws(spark, sf001):
    req = read_table(spark, sf001, "message_requests")
    out = messages.message_service(req, store=lambda df: df.checkpoint()).toPandas()
    assert len(out) == req.count() and out.request_id.is_unique
    assert (out.message.str.len() > 0).all()
    sticky = messages.sticky_messages(req).toPandas().set_index("request_id")
    by_id = out.set_index("request_id")
    for rid, row in by_id[by_id.source == "sticky"].iterrows():
        assert row.message == by_id.loc[sticky.loc[rid, "first_request_id"], "message"]


def test_generator_called_once_per_generation_with_fallback(spark):
    rows = [(i + 1, h, 1, 1, 30, "x", "a", "Shop", "bar") for i, h in enumerate([0, 1, 2, 60])]
    req = _requests(spark, rows)

    def generator(prompt):
        if "Shop" not in prompt:
            raise ValueError("unexpected prompt")
        return "  testo generato  "

    out = {r.request_id: r for r in messages.message_service(req, generator, store=lambda df: df.checkpoint()).collect()}
    assert out[1].source == "generated" and out[1].message == "testo generato"
    assert out[2].source == "sticky" and out[2].message == "testo generato"

    def failing(prompt):
        raise RuntimeError("service down")

    out = {r.request_id: r for r in messages.message_service(req, failing, store=lambda df: df.checkpoint()).collect()}
    assert out[1].message == messages.TEMPLATES["bar"].replace("{name}", "Shop")


def test_reuse_stats(spark):
    rows = [(1, 0, 1, 1, 30, "x", "a", "Shop", "elettronica"), (2, 1, 1, 1, 30, "x", "a", "Shop", "elettronica"),
            (3, 0, 1, 2, 40, "y", "b", "Trattoria", "ristorante")]
    marked = messages.message_reuse(_requests(spark, rows), with_ttl=True)
    s = messages.message_reuse_stats(marked, T0 + dt.timedelta(hours=30)).first()
    assert (s.hits, s.misses, s.total, s.active_keys, s.expired_keys) == (1, 2, 3, 1, 1)
    assert abs(s.hit_rate - 1 / 3) < 1e-12


def test_stored_texts_are_not_generated_again(spark):
    rows = [(i + 1, h, 1, i + 1, 30, "x", "a", "Shop", "bar") for i, h in enumerate([0, 60])]
    req = _requests(spark, rows)
    calls = spark.sparkContext.accumulator(0)

    def generator(prompt):
        calls.add(1)
        return "nuovo testo"

    first = messages.message_service(req, generator, store=lambda df: df.checkpoint())
    kept = first.filter("request_id = 1").select("request_id", "message", F.lit("model").alias("source"))
    again = {r.request_id: r.message for r in
             messages.message_service(req, generator, store=lambda df: df.checkpoint(), stored=kept).collect()}
    assert again == {1: "nuovo testo", 2: "nuovo testo"}
    assert calls.value == 3


def test_prompts_carry_every_field_verbatim(spark, sf001):
    prompts = messages.build_prompts(read_table(spark, sf001, "message_requests")).collect()
    seen = {}
    for p in prompts:
        for value in (p.profession, p.interests, p.poi_name, p.category, p.description):
            assert (value or "") in p.prompt
        if p.age is not None:
            assert str(p.age) in p.prompt
        assert "30" in p.prompt and "italiano" in p.prompt
        key = (p.age, p.profession, p.interests, p.poi_name, p.category, p.description)
        assert seen.setdefault(key, p.prompt) == p.prompt


def test_a_stopped_run_goes_on_with_the_texts_it_has(spark):
    prompts = spark.range(40).selectExpr("id request_id", "concat('prompt ', id) prompt", "'fallback' fallback")
    calls, path = spark.sparkContext.accumulator(0), scratch_path(spark, "texts-test")

    def generator(prompt):
        calls.add(1)
        return None if prompt == "prompt 7" else f"text for {prompt}"

    ledger = messages.text_ledger(spark, path)
    half = messages.generate_missing(prompts.filter("request_id < 20"), generator, ledger, step=5)
    assert half.count() == half.count() == 20 and calls.value == 20
    texts = {r.request_id: (r.message, r.source) for r in messages.generate_missing(prompts, generator, ledger, step=5).collect()}
    assert calls.value == 41  # the rest, and the one that failed
    assert texts == {i: (f"text for prompt {i}", "model") if i != 7 else ("fallback", "template") for i in range(40)}
    later = messages.generate_missing(prompts, lambda p: "late", ledger)
    assert {r.message for r in later.filter("request_id in (7, 8)").collect()} == {"late", "text for prompt 8"}


def test_requests_are_not_broadcast(spark, sf001):
    plan = messages.sticky_messages(read_table(spark, sf001, "message_requests"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
