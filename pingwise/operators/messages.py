"""Personalised messages for in-range events, with reuse so the text generator is called rarely.

Lookup order per request (in request time order):

1. sticky: a user who already received a message for a shop gets the same one again;
2. segment reuse: requests with the same age band, profession, interests and shop
   share a message while it lives (24 h, 48 h for the four template categories);
3. generation: the external generator writes a new message (once per generation);
4. template: the category template, used when there is no generator or it fails.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingwise.functions.text import age_band, normalized_interests
from pingwise.functions.time import ts
from pingwise.session import shuffled, store_rows
from pingwise.sources.versions import VersionedTable

# Categories with their own template; their messages also live longer.
TEMPLATE_CATEGORIES = ["ristorante", "bar", "abbigliamento", "supermercato"]
SHORT_TTL_HOURS = 24
LONG_TTL_HOURS = 48

# Texts that are generated before they are stored.
GENERATED_PER_STEP = 10_000

# Fallback wording per template; {name} is replaced by the shop name.
TEMPLATES = {
    "ristorante": "Il menu del giorno di {name} è pronto. Tavolo libero, buon appetito!",
    "bar": "Un espresso da {name}? Il bancone si trova dietro la prossima curva.",
    "abbigliamento": "{name} ha rinnovato la vetrina: trova la tua taglia prima che finisca.",
    "supermercato": "Manca qualcosa in frigo? {name} è aperto e sulla tua strada.",
    "generic": "Oggi {name} ha una sorpresa per chi entra. Bastano due minuti.",
}

PROMPT_TEMPLATE = (
    "Scrivi un messaggio promozionale in italiano di al massimo 30 parole per un utente di %s anni, "
    "professione %s, interessi %s. Il negozio è %s (categoria %s). Descrizione: %s. "
    "Write at most 30 words, in Italian.")


def segment_key() -> F.Column:
    """MD5 of 'band:profession:interests:name:category' over the request's profile and shop."""
    text = F.concat_ws(":", age_band(F.col("profile.age")),
                       F.lower(F.coalesce(F.col("profile.profession"), F.lit(""))),
                       normalized_interests(F.col("profile.interests")),
                       F.lower(F.coalesce(F.col("poi.name"), F.lit(""))),
                       F.lower(F.coalesce(F.col("poi.category"), F.lit(""))))
    return F.md5(F.encode(text, "UTF-8"))


def message_segments(requests: DataFrame) -> DataFrame:
    """Each request with the key of the segment that can share its message."""
    return requests.select("request_id", segment_key().alias("segment_key"))


def template_name(category_col="poi.category") -> F.Column:
    """The template for a shop category: the lower-cased category when it has one, else 'generic'."""
    category = F.lower(F.col(category_col) if isinstance(category_col, str) else category_col)
    return F.when(category.isin(TEMPLATE_CATEGORIES), category).otherwise(F.lit("generic"))


def template_text(template: F.Column, name: F.Column) -> F.Column:
    """The template's wording with the shop name in place of {name} (NULL names count as '')."""
    wording = F.create_map(*[x for k, v in TEMPLATES.items() for x in (F.lit(k), F.lit(v))])[template]
    return F.replace(wording, F.lit("{name}"), F.coalesce(name, F.lit("")))


def template_messages(requests: DataFrame) -> DataFrame:
    """The fallback message per request: its category template naming the shop."""
    t = template_name()
    return requests.select("request_id", t.alias("template"), template_text(t, F.col("poi.name")).alias("message"))


def build_prompts(requests: DataFrame) -> DataFrame:
    """One generation prompt per request from the profile, the shop and its description."""
    fields = [F.col("profile.age").alias("age"), F.col("profile.profession").alias("profession"),
              F.col("profile.interests").alias("interests"), F.col("poi.name").alias("poi_name"),
              F.col("poi.category").alias("category"), F.col("poi.description").alias("description")]
    df = requests.select("request_id", *fields)
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in
             ("age", "profession", "interests", "poi_name", "category", "description")]
    return df.withColumn("prompt", F.format_string(PROMPT_TEMPLATE, *texts))


def plain_prompts(requests: DataFrame) -> DataFrame:
    """The request's stored fields joined with ' | ' as prompt, NULL without a description; a short fallback text.

    For generators that need no instructions, such as a stand-in whose texts can be foretold.
    """
    fields = [F.coalesce("profile.age", F.lit(0)).cast("string")] + [
        F.coalesce(c, F.lit("")) for c in ("profile.profession", "profile.interests", "poi.name", "poi.category",
                                           "poi.description")]
    return requests.select(
        "request_id", F.when(F.col("poi.description") != "", F.concat_ws(" | ", *fields)).alias("prompt"),
        F.concat(template_name(), F.lit(": "), F.coalesce("poi.name", F.lit(""))).alias("fallback"))


def sticky_messages(requests: DataFrame) -> DataFrame:
    """For each request, the first request of the same user and shop (NULL shop matches only NULL)."""
    first = (requests.groupBy("user_id", "shop_id")
             .agg(F.min(F.struct("request_time", "request_id")).alias("_first")))
    r = requests.alias("r").join(shuffled(first).alias("f"), F.col("r.user_id").eqNullSafe(F.col("f.user_id"))
                                 & F.col("r.shop_id").eqNullSafe(F.col("f.shop_id")))
    return r.select(F.col("r.request_id").alias("request_id"), F.col("r.user_id").alias("user_id"),
                    F.col("r.shop_id").alias("shop_id"), F.col("f._first.request_id").alias("first_request_id"),
                    (F.col("f._first.request_id") != F.col("r.request_id")).alias("sticky"))


def ttl_hours() -> F.Column:
    return F.when(F.lower(F.col("poi.category")).isin(TEMPLATE_CATEGORIES), LONG_TTL_HOURS).otherwise(SHORT_TTL_HOURS)


REUSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("segment_key", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("generated_at", T.TimestampType()),
    T.StructField("ttl_hours", T.IntegerType()), T.StructField("_chunk", T.LongType())])
# Width of the time chunks a segment's requests are cut into, so one busy segment is folded in parallel.
CHUNK_DAYS = 7


def _fold_generations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk requests sorted by (segment, chunk, time, id), carrying the live generation across batches.

    Each chunk starts from its ``_g_in``: the generation in force when it begins
    (NULL for a fresh start).
    """
    key, gen, ttl = None, None, None
    for pdf in batches:
        if pdf.empty:
            continue
        status, generated = [], []
        for k, c, g_in, t, h in zip(pdf["segment_key"], pdf["_chunk"], pdf["_g_in"], pdf["request_time"],
                                     pdf["ttl_hours"]):
            if (k, c) != key:
                key, gen = (k, c), (None if pd.isna(g_in) else g_in)
            if gen is None or t > gen + pd.Timedelta(hours=int(h)):
                gen = t
                status.append("generated")
            else:
                status.append("reused")
            generated.append(gen)
        yield pd.DataFrame({"request_id": pdf["request_id"], "segment_key": pdf["segment_key"],
                            "status": status, "generated_at": generated, "ttl_hours": pdf["ttl_hours"],
                            "_chunk": pdf["_chunk"]})


def _fold(rows: DataFrame, parts: int) -> DataFrame:
    return (rows.repartition(parts, "segment_key", "_chunk")
            .sortWithinPartitions("segment_key", "_chunk", "request_time", "request_id")
            .mapInPandas(_fold_generations, REUSE_SCHEMA))


def message_reuse(requests: DataFrame, with_ttl: bool = False, chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """Mark each request 'generated' or 'reused' within its segment, with the generation in force.

    A message generated at g lives until g + ttl; a later request at t reuses it
    when t <= g + ttl, and reuse never extends it. Each generation depends on the
    previous one, so no window or session function expresses it. Each segment's
    requests are cut into time chunks that are folded in parallel (sorted Arrow
    batches carrying only the current generation, so memory stays bounded) as if
    each chunk started fresh. A small per-chunk table then gives every chunk the
    generation in force at its start (the last generation of the chunk before);
    chunks where that generation is still live at their first request are folded
    again from it, and the check repeats until no chunk changes. A busy segment
    therefore spreads over as many tasks as it has chunks.
    """
    spark = requests.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, 1)
    keyed = (requests.select("request_id", "request_time", segment_key().alias("segment_key"),
                             ttl_hours().cast("int").alias("ttl_hours"))
             .withColumn("_chunk", F.floor(F.unix_seconds("request_time") / (chunk_days * 86400)).cast("long")))
    keyed = store_rows(keyed, "keyed_requests")
    firsts = keyed.groupBy("segment_key", "_chunk").agg(F.min("request_time").alias("_first"),
                                                        F.first("ttl_hours").alias("_ttl"))
    marked = _fold(keyed.withColumn("_g_in", F.lit(None).cast("timestamp")), parts)
    marked = store_rows(marked, "marked_requests")
    used = firsts.select("segment_key", "_chunk", F.lit(None).cast("timestamp").alias("_used"))
    firsts = store_rows(firsts, "first_requests")
    rounds = 0
    while True:
        outs = marked.groupBy("segment_key", "_chunk").agg(F.max("generated_at").alias("_out"))
        by_chunk = Window.partitionBy("segment_key").orderBy("_chunk")
        state = (firsts.join(shuffled(outs), ["segment_key", "_chunk"]).join(shuffled(used), ["segment_key", "_chunk"])
                 .withColumn("_prev", F.lag("_out").over(by_chunk)))
        # The incoming generation matters only while it is still live at the chunk's first request.
        live = F.col("_prev") + F.make_dt_interval(hours=F.col("_ttl")) >= F.col("_first")
        state = state.withColumn("_need", F.when(live, F.col("_prev")))
        dirty = store_rows(state.filter(~F.col("_need").eqNullSafe(F.col("_used")))
                           .select("segment_key", "_chunk", F.col("_need").alias("_g_in")), "chunks_to_fold")
        if dirty.isEmpty():
            break
        rounds += 1
        refold = _fold(keyed.join(shuffled(dirty), ["segment_key", "_chunk"]), parts)
        marked = (marked.join(shuffled(dirty.select("segment_key", "_chunk")), ["segment_key", "_chunk"], "left_anti")
                  .unionByName(refold))
        used = (used.join(shuffled(dirty.select("segment_key", "_chunk")), ["segment_key", "_chunk"], "left_anti")
                .unionByName(dirty.withColumnRenamed("_g_in", "_used")))
        # Each round's tables refer to the previous round's; checkpoints keep the plans flat.
        marked = marked.checkpoint()
        used = used.checkpoint()
    cols = ["request_id", "segment_key", "status", "generated_at"] + (["ttl_hours"] if with_ttl else [])
    return marked.select(*cols)


def message_reuse_stats(marked: DataFrame, as_of) -> DataFrame:
    """Hits, misses, hit rate, and segments live or expired at ``as_of``.

    ``marked`` is :func:`message_reuse` output with ``with_ttl=True``.
    """
    at = ts(as_of)
    latest = (marked.filter((F.col("status") == "generated") & (F.col("generated_at") <= at))
              .groupBy("segment_key")
              .agg(F.max(F.struct("generated_at", "ttl_hours")).alias("_g"))
              .select((F.col("_g.generated_at") + F.make_dt_interval(hours=F.col("_g.ttl_hours"))).alias("_expiry")))
    keys = latest.agg(F.count_if(F.col("_expiry") >= at), F.count_if(F.col("_expiry") < at))
    return marked.agg(F.count_if(F.col("status") == "reused").alias("hits"),
                      F.count_if(F.col("status") == "generated").alias("misses"),
                      F.count(F.lit(1)).alias("total")).select(
        "hits", "misses", "total",
        F.coalesce(F.try_divide(F.col("hits"), F.nullif(F.col("total"), F.lit(0))), F.lit(0.0))
        .cast("double").alias("hit_rate"),
        keys.select(keys.columns[0]).scalar().alias("active_keys"),
        keys.select(keys.columns[1]).scalar().alias("expired_keys"))


def generate_messages(prompts: DataFrame, generator: Callable[[str], str] | None = None,
                      stored: DataFrame | None = None) -> DataFrame:
    """Call ``generator(prompt)`` once per row; strip the text, fall back to the row's template.

    ``prompts`` has ``request_id``, ``prompt`` and ``fallback``. Rows whose
    ``request_id`` already has a message in ``stored`` are skipped, so a rerun
    calls the generator only for generations without a stored text. Rows run in
    Arrow batches on the executors; a failing or empty generation takes the
    fallback. The caller should store the result before joining it back, because
    Spark may run a task again and a generator need not be deterministic.
    """
    if stored is not None:
        prompts = prompts.join(shuffled(stored.select("request_id")), "request_id", "left_anti")
    schema = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("message", T.StringType()),
                           T.StructField("source", T.StringType())])

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts, sources = [], []
            for prompt, fallback in zip(pdf["prompt"], pdf["fallback"]):
                text = None
                if generator is not None:
                    try:
                        text = (generator(prompt) or "").strip()
                    except Exception:
                        text = None
                if text:
                    texts.append(text)
                    sources.append("model")
                else:
                    texts.append(fallback)
                    sources.append("template")
            yield pd.DataFrame({"request_id": pdf["request_id"], "message": texts, "source": sources})

    if generator is None:
        return prompts.select("request_id", F.col("fallback").alias("message"), F.lit("template").alias("source"))
    return prompts.select("request_id", "prompt", "fallback").mapInPandas(call, schema)


def text_ledger(spark: SparkSession, path: str) -> VersionedTable:
    """The stored texts of all generations, one row per ``request_id`` that a text was generated for."""
    return VersionedTable(spark, path, T.StructType.fromDDL("request_id bigint, message string, source string, store_part int"),
                          ["request_id"], "store_part")


def generate_missing(prompts: DataFrame, generator: Callable[[str], str] | None, ledger: VersionedTable,
                     step: int = GENERATED_PER_STEP) -> DataFrame:
    """The messages of ``prompts``, calling ``generator`` only for those whose generated text is not in ``ledger``.

    Every ``step`` texts are added to the ledger before more are asked for, so a run that stopped goes on where it was and repeats at most
    one step. A template that stood in for a failed call is replaced once a later run gets a text.
    """
    finished = ledger.current()
    if generator is not None:
        finished = finished.filter("source = 'model'")
    missing = store_rows(prompts.join(shuffled(finished.select("request_id")), "request_id", "left_anti"), "missing_texts")
    steps = -(-missing.count() // step)
    for k in range(steps):
        part = missing.filter(F.pmod(F.xxhash64("request_id"), F.lit(steps)) == k)
        ledger.append(generate_messages(part, generator).withColumn("store_part", F.lit(0)), uuid.uuid4().hex)
    return ledger.current().join(shuffled(prompts.select("request_id")), "request_id", "left_semi").select("request_id", "message", "source")


def message_service(requests: DataFrame, generator: Callable[[str], str] | None = None,
                    store: Callable[[DataFrame], DataFrame] | None = None,
                    stored: DataFrame | None = None, prompts: DataFrame | None = None) -> DataFrame:
    """Give every request a message: sticky, else reused for its segment, else newly generated.

    ``generated_at`` is the time of the request that the message was generated for. ``prompts``
    (``request_id``, ``prompt``, ``fallback``) replaces the prompts of :func:`build_prompts` and the templates.

    ``store`` materialises the generated texts (for example a checkpoint or a
    written table) before they are joined back, so each generation is called once.
    ``stored`` holds texts of earlier runs (``request_id``, ``message``, ``source``)
    that are reused instead of calling the generator again.
    """
    sticky = sticky_messages(requests)
    fresh = requests.join(shuffled(sticky.filter(~F.col("sticky")).select("request_id")), "request_id", "left_semi")
    marked = message_reuse(fresh)
    gens = marked.filter(F.col("status") == "generated").select("request_id")
    if prompts is None:
        prompts = build_prompts(requests).join(
            shuffled(template_messages(requests).select("request_id", F.col("message").alias("fallback"))), "request_id")
    generated = generate_messages(prompts.join(shuffled(gens), "request_id", "left_semi"), generator, stored)
    if stored is not None:
        generated = generated.unionByName(
            stored.select("request_id", "message", "source").join(shuffled(gens), "request_id", "left_semi"))
    if store is not None:
        generated = store(generated)
    gen_by_time = (marked.filter(F.col("status") == "generated").join(shuffled(generated), "request_id")
                   .select("segment_key", "generated_at", F.col("message").alias("_gen_msg")))
    own = (marked.join(shuffled(gen_by_time), ["segment_key", "generated_at"])
           .select("request_id", "segment_key", F.col("status").alias("source"), F.col("_gen_msg").alias("message"),
                   "generated_at"))
    first_msg = own.select(F.col("request_id").alias("first_request_id"), F.col("message").alias("_first_msg"),
                           "generated_at")
    keys = message_segments(requests)
    stuck = (sticky.filter(F.col("sticky")).join(shuffled(first_msg), "first_request_id")
             .join(shuffled(keys), "request_id")
             .select("request_id", "segment_key", F.lit("sticky").alias("source"), F.col("_first_msg").alias("message"),
                     "generated_at"))
    return own.unionByName(stuck)
