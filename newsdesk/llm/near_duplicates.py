"""Near-duplicate documents by a Hamming join of MinHash signatures.

A document is the set of its five-word shingles.  Its signature holds 32
minima of 16 bits; two sets of Jaccard similarity ``s`` agree in a share
``s`` of them.  The signatures are split into eight chunks of four values.  If
two signatures differ in at most 15 values, some chunk differs in at most one,
so all such pairs meet when each chunk is looked up four times, each time
leaving out one value.  Pairs beyond that distance mostly meet as well: a pair
at the default threshold of 0.75 is missed with a chance of 1 in 40,000.

Documents with equal sets form a class and only its first member is looked
up.  Where many classes meet, each is first compared with one hub per chunk;
those that stay apart are then compared with each other in blocks.  Every link is confirmed
on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdesk.llm import words as W
from newsdesk.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast
from newsdesk.session import fresh_dir, materialize
from newsdesk.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY = 75  # percent
VALUES, CHUNK = 32, 4
# Signatures further apart than this belong to sets below the threshold: of
# pairs at 0.75 one in a million differs in more values.
FAR = 20
SKETCH = "doc_id long, n_shingles long, sum_a long, sum_b long, signature binary"

_SEEDS = np.random.default_rng(71).integers(0, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles in ascending order, and where each text's start.

    A text with fewer than five words has its whole word sequence as its only
    shingle; one without words has none.  A-Z count as a-z.
    """
    data, at = W.joined(texts)
    starts, ends = W.runs(~W.WHITE[data])
    hashes = W.span_hashes(data, starts, ends, W.FOLDED_CODES)
    first = np.searchsorted(starts, at)
    n_words = np.diff(first)
    # Position i holds the shingle that starts at word i.
    total = np.zeros(len(hashes), np.uint64)
    for k in range(SHINGLE_WORDS):
        total[:len(hashes) - k or None] += W.mixed(hashes[k:] + np.uint64(k))
    n = np.where(n_words >= SHINGLE_WORDS, n_words - SHINGLE_WORDS + 1, np.minimum(n_words, 1))
    places = np.repeat(first[:-1] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
    owner, shingles = np.repeat(np.arange(len(texts)), n), W.mixed(total[places])
    for t in np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS)).tolist():
        own = hashes[first[t]:first[t + 1]]
        shingles[np.searchsorted(owner, t)] = W.mixed(np.array([sum(int(W.mixed(own[i:i + 1] + np.uint64(i))[0]) for i in range(len(own)))
                                                               + len(own) & (1 << 64) - 1], np.uint64))[0]
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    owner, shingles = owner[new], shingles[new]
    return shingles, np.searchsorted(owner, np.arange(len(texts) + 1))


def sketches(docs: DataFrame) -> DataFrame:
    """Set size, two checksums of the set and the signature of every document (:data:`SKETCH`)."""

    def run(batches):
        for part in W.slices(batches):
            shingles, at = shingle_sets(part.column(1))
            n, filled = np.diff(at), np.flatnonzero(np.diff(at))
            sums = np.zeros((2, len(n)), np.uint64)
            signature = np.zeros((len(n), VALUES), np.uint16)
            if len(filled):
                begin = at[filled]
                sums[0, filled] = np.add.reduceat(shingles, begin)
                sums[1, filled] = np.add.reduceat(W.mixed(shingles), begin)
                for k, seed in enumerate(_SEEDS):
                    signature[filled, k] = W.mixed(np.minimum.reduceat(shingles * seed, begin)) >> np.uint64(48)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column(0), "n_shingles": pa.array(n, pa.int64()), "sum_a": sums[0].view(np.int64),
                "sum_b": sums[1].view(np.int64), "signature": pa.array([x.tobytes() for x in signature], pa.binary())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(W.tidy(run), SKETCH)


def _signatures(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint16).reshape(-1, VALUES).astype(np.uint64)


def lookups(classes: DataFrame) -> DataFrame:
    """``(key, doc_id, place)``: the keys under which each signature is looked up.

    ``place`` orders the documents under a key at random, with an order of its
    own for each chunk.
    """
    def run(batches):
        for batch in batches:
            values, ids = _signatures(batch.column(1).to_pylist()), np.asarray(batch.column(0)).astype(np.int64)
            keys, places = [], []
            for c in range(VALUES // CHUNK):
                for left_out in range(CHUNK):
                    key = np.full(len(ids), c * CHUNK + left_out, np.uint64)
                    for v in range(CHUNK):
                        if v != left_out:
                            key = (key << np.uint64(16)) + values[:, c * CHUNK + v]
                    keys.append(key)
                    places.append(W.mixed(ids.view(np.uint64) * np.uint64(2 * c + 3)) >> np.uint64(32))
            yield pa.RecordBatch.from_pydict({"key": np.concatenate(keys).view(np.int64), "doc_id": np.tile(ids, len(keys)),
                                              "place": np.concatenate(places).astype(np.uint32).view(np.int32)})

    return classes.select("doc_id", "signature").mapInArrow(W.tidy(run), "key long, doc_id long, place int")


def meetings(keys: DataFrame) -> DataFrame:
    """``(key, doc_id, hub)`` of every key with several documents; the hub is the first of them."""
    under = Window.partitionBy("key").orderBy("place", "doc_id")
    return (keys.select("key", "doc_id", F.first("doc_id").over(under).alias("hub"),
                        ((F.row_number().over(under) > 1) | F.lead("doc_id").over(under).isNotNull()).alias("met"))
            .where("met").drop("met"))


def near_pairs(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose signatures aren't too far apart."""
    def run(batches):
        for batch in batches:
            apart = np.count_nonzero(_signatures(batch.column(2).to_pylist()) != _signatures(batch.column(3).to_pylist()), axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(apart <= FAR))

    side = lambda name: classes.select(F.col("doc_id").alias(name), F.col("signature").alias(f"signature_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "signature_a", "signature_b")
            .mapInArrow(W.tidy(run), "a long, b long"))


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    found = text_sets(docs, ids)
    side = lambda name: found.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    size = lambda values: F.size(values).cast("long")
    shared = size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * shared >= SIMILARITY * (size("set_a") + size("set_b") - shared)).select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """``(doc_id, component_id)`` of every linked document: the smallest number it reaches.

    Each round takes the smallest label among the neighbours and then the
    label's own label, so labels travel in doubling steps.  Labels are shuffled
    only if there are more of them than fit a broadcast.
    """
    ends = [F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x in "ab" for y in "ab"]
    # Each document is its own neighbour too.
    both = materialize(links.select(F.explode(F.array(*ends)).alias("link")).select("link.*").distinct())
    labels = materialize(both.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("label")))
    sent = F.broadcast if labels.count() <= BROADCAST_ROW_LIMIT else lambda df: df
    while True:
        step = (both.join(sent(labels.select(F.col("doc_id").alias("b"), "label")), "b").groupBy("a")
                .agg(F.min("label").alias("next"), F.max(F.when(F.col("a") == F.col("b"), F.col("label"))).alias("label")))
        onward = labels.select(F.col("doc_id").alias("next"), F.col("label").alias("onward"))
        after = materialize(step.join(sent(onward), "next").select(F.col("a").alias("doc_id"), F.least("next", "onward").alias("label"),
                                                                   (F.least("next", "onward") != F.col("label")).alias("changed")))
        labels = after.select("doc_id", "label")
        if after.where("changed").isEmpty():
            return labels.withColumnRenamed("label", "component_id")


def text_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``(doc_id, shingles)`` of the documents that ``ids(doc_id)`` names.

    The texts are shuffled only if more documents are named than fit a broadcast.
    """
    def run(batches):
        for part in W.slices(batches):
            shingles, at = shingle_sets(part.column(1))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), "shingles": pa.ListArray.from_arrays(
                at.astype(np.int32), shingles.view(np.int64))})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .join(bounded_broadcast(ids, BROADCAST_ROW_LIMIT), "doc_id", "left_semi")
            .mapInArrow(W.tidy(run), "doc_id long, shingles array<long>"))


def linked(group: pa.Table) -> pa.Table:
    """Links between documents of different components in one group."""
    ids, component = (np.asarray(group.column(c)) for c in ("doc_id", "component"))
    sets = group.column("shingles").combine_chunks()
    sizes = np.diff(np.asarray(sets.offsets))
    starts, known = np.cumsum(sizes) - sizes, np.unique(np.asarray(sets.flatten()), return_inverse=True)[1]
    names, many = np.unique(component, return_counts=True)
    out = [np.zeros((0, 2), np.int64)]
    # Of two components at most one is the largest.
    for i in np.flatnonzero(component != names[many.argmax()]).tolist():
        own = np.zeros(len(known), bool)
        own[known[starts[i]:starts[i] + sizes[i]]] = True
        shared = np.add.reduceat(own[known].astype(np.int64), starts)
        near = (100 * shared >= SIMILARITY * (sizes + sizes[i] - shared)) & (component != component[i])
        out.append(np.stack([np.minimum(ids[near], ids[i]), np.maximum(ids[near], ids[i])], axis=1))
    a, b = np.unique(np.concatenate(out), axis=0).T
    return pa.table({"a": a, "b": b})


def links_between(keys: DataFrame, labels: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between documents that met under a key and are still in different components.

    A document that is similar enough to another has three quarters of its shingles
    in common with it, so those with more shingles of their own are left out.
    The others are gathered around the largest component they met and
    compared there in blocks.  A group of ``n`` documents makes blocks of about
    ``4 * sqrt(n)``, so no task gets a whole group.
    """
    nodes = labels.select("doc_id", F.col("component_id").alias("component"),
                          F.count("*").over(Window.partitionBy("component_id")).alias("members"))
    placed = (keys.select("key", "doc_id").join(nodes, "doc_id", "left")
              .select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"), F.coalesce("members", F.lit(1)).alias("members")))

    def apart(rows: DataFrame) -> DataFrame:
        under = Window.partitionBy("key")
        return (rows.withColumns({"around": F.max(F.struct("members", "component")).over(under)["component"],
                                  "low": F.min("component").over(under), "high": F.max("component").over(under)})
                .where("low < high").drop("low", "high"))

    met = materialize(apart(placed).drop("around"))
    sets = materialize(text_sets(docs, met.select("doc_id").distinct()))
    shingles = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    own = (shingles.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("doc_id").alias("doc_id")).where("texts = 1")
           .groupBy("doc_id").agg(F.count("*").alias("own")))
    able = (sets.select("doc_id", F.size("shingles").alias("size")).join(own, "doc_id", "left")
            .where(100 * F.coalesce("own", F.lit(0)) <= (100 - SIMILARITY) * F.col("size")).select("doc_id"))
    rows = materialize(apart(met.join(able, "doc_id", "left_semi")).select("around", "doc_id", "component").distinct())
    blocks = rows.groupBy("around").agg(F.ceil(F.sqrt(F.count("*")) / 4).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (rows.join(blocks, "around").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("around", "doc_id", "component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")))
    return (dealt.join(sets, "doc_id").groupBy("around", "x", "y").applyInArrow(linked, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, folder: str) -> DataFrame:
    """Component of every row of ``docs(doc_id, text)`` under links of 75 percent similarity or more.

    ``kept`` is true for one document of each component, that with the
    smallest number.  Null and empty texts are linked with nothing.  Rows without
    a number can't be told apart, so they have no component, stand for no other
    row and are kept.  Sketches are written to ``folder``.
    """
    spark = docs.sparkSession
    sketches(docs).write.parquet(folder)
    rows = spark.read.schema(SKETCH).parquet(folder)
    same = ["sum_a", "sum_b", "n_shingles"]
    classes = materialize(rows.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                          .agg(F.min(F.struct("doc_id", "signature")).alias("first")).select(*same, "first.*"))
    shared = materialize(meetings(lookups(classes)))

    pair = [F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")]
    to_hubs = near_pairs(shared.where("doc_id != hub").select(*pair).distinct(), classes)
    links = materialize(confirmed(materialize(to_hubs), docs))
    labels = components(links)
    found = classes.join(labels, "doc_id", "left").select("doc_id", *same, F.coalesce("component_id", "doc_id").alias("class_component"))
    more = materialize(links_between(shared, labels, docs))
    if not more.isEmpty():
        # Of all links between two components one is enough, and the components are few.
        side = lambda name: labels.select(F.col("doc_id").alias(name), F.col("component_id").alias(f"part_{name}"))
        parts = (more.join(side("a"), "a", "left").join(side("b"), "b", "left")
                 .select(F.coalesce("part_a", "a").alias("a"), F.coalesce("part_b", "b").alias("b")).distinct())
        joined = components(parts).select(F.col("doc_id").alias("class_component"), "component_id")
        found = found.join(joined, "class_component", "left").withColumn("class_component", F.coalesce("component_id", "class_component"))
    found = found.select(*same, "class_component")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_component", "doc_id"))
    return (rows.join(found, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), fresh_dir(spark, "sketches"))
