"""Mixing sources of training text to target weights.

A source's natural weight is its share of all tokens. Raising the shares to an
exponent between 0 and 1 (a temperature) moves the mix from the natural one
towards an even one. The exponent is found by bisection: the one whose weights
reach a target entropy, lowered no further than the most often repeated source
allows. The weights then become a plan: each source is cut into
blocks of about equal size, the blocks are put into a random order once for each
pass over the source, and blocks are taken until the source's token budget is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrecon.llm.texts import stored, text_of

TARGET_EVENNESS = 0.97
MAX_REPEATS = 4.0
BLOCKS = 1024
BISECTIONS = 30
STEPS_A_PASS = 5
WORD = r"[^ \\t-\\r]+"


def mix_sources(
    docs: DataFrame,
    evenness: float = TARGET_EVENNESS,
    max_repeats: float = MAX_REPEATS,
    budget: int | None = None,
    blocks: int = BLOCKS,
    seed: int = 17,
) -> DataFrame:
    """One row for each time a document is used: doc_id, source, n_tokens, epoch, block_order, order_in_block.

    Reading the rows by (block_order, order_in_block) gives the mixed corpus.
    ``evenness`` is the target entropy as a share of the greatest possible;
    ``max_repeats`` limits how often a source is passed over; ``budget`` is the
    number of tokens to draw, by default as many as there are. Each source's
    tokens differ from its weight by at most half a block, and no source has more than
    ``blocks`` blocks. Tokens are runs of non-blank characters. Documents without
    any have no weight and are left out; a null source is a source of its own.
    """
    tokens = F.expr(f"regexp_count(text, '{WORD}')").cast("bigint")
    sized = docs.select("doc_id", "source", text_of("text").alias("text")).select("doc_id", "source", tokens.alias("n_tokens"))
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(blocks))
    sized = stored(sized.filter("n_tokens > 0").withColumn("block", block), "sized-documents")
    in_blocks = stored(sized.groupBy("source", "block").agg(F.sum("n_tokens").alias("tokens")), "blocks")
    plan = stored(_block_plan(in_blocks, source_weights(in_blocks, evenness, max_repeats, budget), seed), "block-plan")
    used = sized.withColumnRenamed("source", "own_source").withColumnRenamed("block", "own_block")
    same = F.col("own_source").eqNullSafe(F.col("source")) & (F.col("own_block") == F.col("block"))
    return used.join(plan, same).select(
        "doc_id", "source", "n_tokens", "epoch", "block_order", F.xxhash64("doc_id", "epoch", F.lit(seed)).alias("order_in_block")
    )


def source_weights(in_blocks: DataFrame, evenness: float, max_repeats: float, budget: int | None = None) -> DataFrame:
    """(source, tokens, weight, wanted): each source's share of the mix and its budget in tokens."""
    sources = stored(in_blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).repartition(1), "sources")
    found = sources.agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("n")).first()
    total = found.tokens or 1
    drawn = min(budget or total, int(max_repeats * total))
    share = F.col("tokens") / F.lit(float(total))

    def measured(exponents: list[float]) -> list[tuple[float, float]]:
        """The evenness and the most repeats of the weights at each exponent."""
        powers = [F.pow(share, F.lit(x)) for x in exponents]
        sums = sources.agg(
            *[F.sum(p).alias(f"z{i}") for i, p in enumerate(powers)],
            *[F.sum(p * F.ln(p)).alias(f"e{i}") for i, p in enumerate(powers)],
            *[F.max(p / F.col("tokens")).alias(f"r{i}") for i, p in enumerate(powers)],
        )
        greatest = F.ln(F.lit(float(max(found.n, 2))))
        rows = sums.select(
            F.array(*[(F.ln(f"z{i}") - F.col(f"e{i}") / F.col(f"z{i}")) / greatest for i in range(len(powers))]).alias("evenness"),
            F.array(*[F.col(f"r{i}") / F.col(f"z{i}") * float(drawn) for i in range(len(powers))]).alias("repeats"),
        ).first()
        return list(zip(rows.evenness, rows.repeats))

    # The largest exponent that is even enough, or the smallest that repeats no source too often.
    exponent = 1.0
    if found.n > 1:
        even = _bisect(lambda xs: [e >= evenness for e, _ in measured(xs)])
        rare = _bisect(lambda xs: [r > max_repeats for _, r in measured(xs)])
        exponent = max(even, rare)
    power = F.pow(share, F.lit(exponent))
    scale = sources.agg(F.sum(power)).first()[0] or 1.0
    return sources.withColumn("weight", power / F.lit(scale)).withColumn("wanted", F.col("weight") * float(drawn))


def _bisect(holds) -> float:
    """Where between 0 and 1 a condition that holds below a point ends; each pass over the sources halves several times."""
    low, high = 0.0, 1.0
    if holds([1.0])[0]:
        return 1.0
    if not holds([0.0])[0]:
        return 0.0
    cuts = 1 << STEPS_A_PASS
    for _ in range(BISECTIONS // STEPS_A_PASS):
        points = [low + (high - low) * i / cuts for i in range(1, cuts)]
        true = sum(holds(points))
        low, high = (points[true - 1] if true else low), (points[true] if true < len(points) else high)
    return high


def _block_plan(in_blocks: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """(source, block, epoch, block_order) of every block taken: whole passes, then part of one."""
    weights = weights.select(F.col("source").alias("of"), "wanted", F.col("tokens").alias("all_tokens"))
    passes: Column = F.explode(F.sequence(F.lit(0), F.floor(F.col("wanted") / F.col("all_tokens")).cast("int")))
    drawn = in_blocks.join(weights, F.col("source").eqNullSafe(F.col("of"))).select("*", passes.alias("epoch"))
    shuffled = Window.partitionBy("source", "epoch").orderBy(F.xxhash64("block", "epoch", F.lit(seed + 1)), "block")
    before = F.sum("tokens").over(shuffled.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")
    left = F.col("wanted") - F.col("epoch") * F.col("all_tokens")
    taken = drawn.select("*", before.alias("before"), left.alias("left")).filter("before + tokens / 2 <= left")
    # A block's place in the whole mix: how far its source has come when it is read.
    order = (F.col("epoch") * F.col("all_tokens") + F.col("before")) / F.col("wanted")
    return taken.select("source", "block", "epoch", order.alias("block_order"))
