"""Mix sources to target weights by a low-discrepancy schedule.

The words of each source, its documents shuffled, are cut into blocks of equal
size. Slot i of the schedule takes the source into whose share of the weights
the i-th golden-ratio point falls, so that every stretch of the mix has nearly
the target proportions. The slots of a source, counted in order, take its
blocks one after another, and start over when all are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.shared import stored

BLOCK_WORDS = 64
WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MOST_REPEATS = 2
WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
CHUNK = 1 << 16  # slots that one window ranks


def source_targets(sizes: list[tuple[str | None, int]], weights: Sequence[float] = WEIGHTS,
                   share: float = MIX_SHARE, most: float = MOST_REPEATS) -> list[float]:
    """Words to take from each source: ``share`` of all, dealt by weight.

    ``sizes`` has the sources in the order in which the weights repeat. No source
    gives more than ``most`` times its size; what it can't give is dealt again
    among the others by weight.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    total = share * sum(size for _, size in sizes)
    target, full = [0.0] * len(sizes), set()
    while True:
        rest = total - sum(most * sizes[i][1] for i in full)
        free = [i for i in range(len(sizes)) if i not in full]
        unit = rest / (sum(weight[i] for i in free) or 1)
        target = [float(most * sizes[i][1]) if i in full else unit * weight[i] for i in range(len(sizes))]
        above = {i for i in free if target[i] > most * sizes[i][1]}
        if not above:
            return target
        full |= above


def _offsets(docs: DataFrame) -> DataFrame:
    """Add ``begin``: the words of the source before the document, in shuffled order.

    Documents are dealt into hash buckets, summed within each bucket and then
    over the buckets, so no window holds a whole source.
    """
    buckets = max(1, int(docs.count() ** 0.5) // 4)
    dealt = docs.withColumn("bucket", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(buckets)))
    inner = W.partitionBy("source_no", "bucket").orderBy(F.xxhash64("doc_id"), "doc_id", "row")
    before = F.sum("size").over(inner.rowsBetween(W.unboundedPreceding, -1))
    dealt = dealt.withColumn("within", F.coalesce(before, F.lit(0)))
    outer = W.partitionBy("source_no").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    starts = (dealt.groupBy("source_no", "bucket").agg(F.sum("size").alias("total"))
              .select("source_no", "bucket", F.coalesce(F.sum("total").over(outer), F.lit(0)).alias("base")))
    return (dealt.join(starts, ["source_no", "bucket"])
            .withColumn("begin", F.col("base") + F.col("within")).drop("bucket", "within", "base"))


def schedule(spark: SparkSession, needs: list[int], shares: list[float]) -> DataFrame:
    """``slot``, ``source_no`` and ``turn`` (from 0, within the source) of the whole mix.

    ``needs`` are the slots each source must fill. Golden-ratio points deal them
    by ``shares``; slots beyond a source's need are left out, and the few that
    the points leave open follow at the end.
    """
    total = sum(needs)
    upper, bounds = 0.0, []
    for share in shares:
        upper += share
        bounds.append(upper)
    point = F.expr(f"pmod((id + 1) * {GOLDEN}D, 1.0D)")
    source = F.least(F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= point)), F.lit(len(needs) - 1))
    slots = spark.range(total).select(F.col("id").alias("slot"), source.alias("source_no"),
                                      F.floor(F.col("id") / CHUNK).alias("chunk"))
    inner = F.row_number().over(W.partitionBy("source_no", "chunk").orderBy("slot")) - 1
    counts = stored(slots.groupBy("source_no", "chunk").agg(F.count("*").alias("n")), "mix-slots")
    outer = W.partitionBy("source_no").orderBy("chunk").rowsBetween(W.unboundedPreceding, -1)
    starts = counts.select("source_no", "chunk", F.coalesce(F.sum("n").over(outer), F.lit(0)).alias("base"))
    need = F.get(F.array(*[F.lit(n).cast("long") for n in needs]), F.col("source_no"))
    dealt = (slots.withColumn("inner", inner).join(starts, ["source_no", "chunk"])
             .select("slot", "source_no", (F.col("base") + F.col("inner")).alias("turn")).where(F.col("turn") < need))
    got = dict(counts.groupBy("source_no").agg(F.sum("n")).collect())
    open_ = [(i, got.get(i, 0), n) for i, n in enumerate(needs) if got.get(i, 0) < n]
    if not open_:
        return dealt
    last = (spark.createDataFrame(open_, "source_no int, got long, need long")
            .select("source_no", F.explode(F.expr("sequence(got, need - 1)")).alias("turn"))
            .select((F.col("turn") + total).alias("slot"), "source_no", "turn"))
    return dealt.unionByName(last)


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE, most: int = MOST_REPEATS,
                block_words: int = BLOCK_WORDS, row: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The mix of all ``docs``, and the documents with their sources' targets.

    Sources are taken in the order of their names' code points, NULL last, and
    weighted by ``weights`` in turn. The mix has one row per slot and document
    piece: ``slot``, ``row`` (the document's), ``pass`` (from 0), ``first_word``
    and ``words``. The documents have ``row``, ``doc_id``, ``size`` (words; NULL
    text: 0), ``source_size`` and ``target``. Documents without words give no
    piece. Repeated rows are documents of their own. ``row`` may name a column
    that already numbers the rows.
    """
    spark = docs.sparkSession
    sized = stored(docs.select(
        (F.col(f"`{row}`") if row else F.monotonically_increasing_id()).alias("row"), F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{source}`").alias("source"),
        F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    # One row per source, whose weights must be known one by one.
    sizes = [tuple(r) for r in sized.groupBy("source").agg(F.sum("size")).orderBy(F.col("source").asc_nulls_last()).collect()]
    target = source_targets(sizes, weights, share, most)
    if not sizes:
        sizes, target = [(None, 0)], [0.0]
    plan = spark.createDataFrame([(i, s, n, t) for i, ((s, n), t) in enumerate(zip(sizes, target, strict=True))],
                                 "source_no int, name string, source_size long, target double")
    known = stored(_offsets(sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")),
                   "mix-documents")

    # A source's stream of words runs on from pass to pass and ends at its target.
    blocks = [-(-n // block_words) for _, n in sizes]
    needs = [_slots_for(int(t), n, b, block_words) for t, (_, n), b in zip(target, sizes, blocks, strict=True)]
    slots = schedule(spark, needs, [n / max(1, sum(needs)) for n in needs])
    per = lambda values: F.get(F.array(*[F.lit(v).cast("long") for v in values]), F.col("source_no"))
    slots = (slots.withColumn("n", F.greatest(per(blocks), F.lit(1)))
             .withColumn("pass", F.expr("turn DIV n")).withColumn("block", F.expr("turn % n"))
             .withColumn("left", per([int(t) for t in target]) - F.col("pass") * per([n for _, n in sizes]))
             .select("slot", "source_no", "pass", "block", "left"))
    pieces = (known.where("size > 0")
              .select("row", "source_no", "begin", (F.col("begin") + F.col("size")).alias("end"),
                      F.explode(F.expr(f"sequence(begin DIV {block_words}, (begin + size - 1) DIV {block_words})")).alias("block")))
    taken = (slots.join(pieces, ["source_no", "block"])
             .withColumn("from", F.greatest("begin", F.col("block") * block_words))
             .withColumn("to", F.least("end", (F.col("block") + 1) * block_words, "left")).where("from < to")
             .select("slot", "row", "pass", (F.col("from") - F.col("begin")).alias("first_word"),
                     (F.col("to") - F.col("from")).alias("words")))
    return taken, known.select("row", "doc_id", "size", "source_size", "target")


def _slots_for(target: int, size: int, blocks: int, block_words: int) -> int:
    """Blocks that a stream of ``target`` words touches; each pass has ``blocks``."""
    if not size:
        return 0
    passes, rest = divmod(target, size)
    return passes * blocks + -(-rest // block_words)


def words_taken(mix: DataFrame, documents: DataFrame) -> DataFrame:
    """``documents`` with ``taken``, the words that the mix takes of each, repeats counted."""
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    return (documents.join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix as documents: the columns of ``docs``, one row for each pass that
    takes a document, with the words that the pass takes. Only where a source
    reaches its target is a text cut; ``n_chars`` then follows it, if there is one.
    """
    # The number stands first, so that columns of any name can follow it.
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("_mix_row"), *[F.col(f"`{c}`") for c in docs.columns]),
                      "mix-input")
    mix, known = mix_sources(numbered, text=text, row="_mix_row", **options)
    taken = (mix.groupBy("row", "pass").agg(F.min("first_word").alias("_mix_first"), F.sum("words").alias("_mix_words"))
             .join(known.select("row", F.col("size").alias("_mix_size")), "row").drop("pass").withColumnRenamed("row", "_mix_row"))
    parts = F.regexp_extract_all(F.col(f"`{text}`"), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    part = F.array_join(F.slice(parts, (F.col("_mix_first") + 1).cast("int"), F.col("_mix_words").cast("int")), "")
    whole = F.col("_mix_words") == F.col("_mix_size")
    rows = numbered.join(taken, "_mix_row").withColumn(text, F.when(whole, F.col(f"`{text}`")).otherwise(part))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(whole, F.col("n_chars")).otherwise(F.length(f"`{text}`")).cast(docs.schema["n_chars"].dataType))
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns])
