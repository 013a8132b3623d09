"""Mixing sources by temperature: small sources gain weight, as far as a repetition limit allows.

A source's weight is its share of the tokens raised to an exponent, normalised. At 1 that is the
natural mix and at 0 an even one. Lowering the exponent raises both the entropy of the weights and
the number of *epochs*, or passes, that the smallest source must make, so either is met by
bisection.

Each source's documents are dealt into blocks, and every epoch goes through the blocks in a new
permutation. The last epoch stops where the source's part of the token budget is spent. Blocks,
permutations and that stop all follow from hashes, so texts are never shuffled or sorted, and the
result does not depend on the order or partitioning of the rows. Everything here is DataFrame code.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from mikomi.llm.documents import row_key, text_or_empty
from mikomi.operators.lookup import Lookup
from mikomi.session import materialize, materialize_as_parquet

# One job evaluates all the exponents that its halvings could visit.
_BISECTION_JOBS = 4
_HALVINGS_PER_JOB = 6

# The blocks of a huge source grow instead of their number, as one task ranks a source's blocks.
_MAX_BLOCKS = 2**18


@dataclass(frozen=True)
class MixTarget:
    """What a mix should achieve.

    ``budget`` is the number of tokens to draw, as a multiple of those in the corpus. ``entropy`` is
    the least entropy of the weights, as a share of an even mix's; it is met with the largest
    exponent that can. ``max_epochs`` limits how often a source is repeated, and takes precedence.
    """

    budget: float = 0.8
    entropy: float = 0.97
    max_epochs: float = 2.0
    block_tokens: int = 2**16
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.budget <= self.max_epochs:
            raise ValueError("The budget must lie between 0 and max_epochs")


@dataclass(frozen=True)
class Mix:
    """The chosen ``exponent``, the ``sources`` (source, tokens, weight, epochs) and the ``draws``.

    A draw has the whole input row as ``document``, its ``n_tokens``, its ``epoch`` from 0 and a
    ``position`` between 0 and 1. In order of position, the blocks of all sources interleave evenly.
    """

    exponent: float
    sources: DataFrame
    draws: DataFrame

    def documents(self) -> DataFrame:
        """The input rows, unchanged, each as often as it is drawn."""
        return self.draws.select("document.*")


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: str | None = None
) -> Mix:
    """Draw from each ``source`` of ``docs`` its weight times the budget, to within half a document.

    ``tokens`` names a column of token counts, in which null and negative values count as 0; by
    default words between ASCII white space are counted. The null source is a source like any other.
    A source without tokens gets no weight and no draws. Elsewhere, empty texts are drawn with their
    block at no cost. Rows with the same source, id and text are drawn or left together.
    """
    count = (
        F.col(tokens)
        if tokens
        else F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+"))
    )
    rows = docs.select(
        F.struct("*").alias("document"),
        "source",
        F.xxhash64(F.lit(target.seed), row_key()).alias("ticket"),
        F.greatest(count.cast("bigint"), F.lit(0)).alias("n_tokens"),
    )
    sizes = materialize_as_parquet(rows.drop("document"), "document-sizes")
    totals = sizes.groupBy("source").agg(
        F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows")
    )
    totals = materialize(totals.filter("tokens > 0"))
    choice = _choose_exponent(totals, target)
    sources = Lookup(_add_source_weights(totals, choice, target), ["source"], "rows")
    stops = _compute_epoch_cutoffs(sources.attach_to(sizes), target).withColumnRenamed(
        "source", "stopped"
    )
    plan = sources.table.join(stops, F.col("source").eqNullSafe(F.col("stopped")))
    draws = _sample_documents(Lookup(plan, ["source"], "rows").attach_to(rows), target)
    return Mix(
        choice.exponent,
        sources.table.select("source", "tokens", "weight", "epochs"),
        draws,
    )


def _choose_exponent(totals: DataFrame, target: MixTarget) -> Row:
    """The exponent for ``target``, with the sum of the sources' powers and of their tokens."""
    count = totals.count()
    if not count:
        return Row(exponent=1.0, powers=1.0, tokens=0)
    least_entropy = target.entropy * math.log(count) - 1e-12
    most_epochs = target.max_epochs * (1 + 1e-12)

    def repeats_too_often(mix: Row) -> bool:
        return (
            target.budget * mix.tokens * mix.most_per_token / mix.powers > most_epochs
        )

    # Both tests hold up to some exponent and fail beyond it, and so does "either of them".
    low, high = _bisect_exponent(
        totals, lambda mix: mix.entropy >= least_entropy or repeats_too_often(mix)
    )
    return high if repeats_too_often(low) or high.entropy >= least_entropy else low


def _bisect_exponent(
    totals: DataFrame, may_rise: Callable[[Row], bool]
) -> tuple[Row, Row]:
    """The mixes just below and above the exponent at which ``may_rise`` turns false."""
    start, width, cells = 0.0, 1.0, 2**_HALVINGS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        width /= cells
        mixes = _compute_mix_stats(
            totals, [start + width * cell for cell in range(cells + 1)]
        )
        if may_rise(mixes[-1]):
            return mixes[-1], mixes[-1]
        while len(mixes) > 2:
            middle = len(mixes) // 2
            mixes = mixes[middle:] if may_rise(mixes[middle]) else mixes[: middle + 1]
        start = mixes[0].exponent
    return mixes[0], mixes[1]


def _compute_mix_stats(totals: DataFrame, exponents: list[float]) -> list[Row]:
    power = F.pow("tokens", "exponent")
    mixes = totals.withColumn("exponent", F.explode(F.lit(exponents))).groupBy(
        "exponent"
    )
    described = mixes.agg(
        F.sum(power).alias("powers"),
        F.sum("tokens").alias("tokens"),
        F.max(power / F.col("tokens")).alias("most_per_token"),
        (F.log(F.sum(power)) - F.sum(power * F.log(power)) / F.sum(power)).alias(
            "entropy"
        ),
    )
    return sorted(described.collect())


def _add_source_weights(totals: DataFrame, choice: Row, target: MixTarget) -> DataFrame:
    weight = F.pow("tokens", choice.exponent) / choice.powers
    # Rounding keeps a whole number of epochs whole, and the order of summation out of the result.
    epochs = F.round(weight * target.budget * choice.tokens / F.col("tokens"), 9)
    blocks = F.least(F.ceil(F.col("tokens") / target.block_tokens), F.lit(_MAX_BLOCKS))
    return totals.withColumns({"weight": weight, "epochs": epochs, "blocks": blocks})


def _block_shuffle_key(epoch: Column, target: MixTarget) -> Column:
    """When a row's block comes up in ``epoch``: a hash, whose order is the epoch's permutation."""
    block = F.pmod("ticket", "blocks")
    return F.xxhash64(F.lit(target.seed), "source", epoch.cast("bigint"), block).alias(
        "turn"
    )


def _compute_epoch_cutoffs(sizes: DataFrame, target: MixTarget) -> DataFrame:
    """Per source, the ``stop`` of its incomplete epoch: the first (turn, ticket) not to be drawn.

    Running totals are taken over a source's blocks, and then over the rows of just one block.
    """
    turns = sizes.select(
        "source",
        _block_shuffle_key(F.floor("epochs"), target),
        "ticket",
        "n_tokens",
        (F.col("epochs") % 1 * F.col("tokens")).alias("allowance"),
    )
    spent = F.sum("n_tokens").alias("n_tokens")
    blocks = turns.groupBy("source", "turn", "allowance").agg(spent)
    by_turn = Window.partitionBy("source").orderBy("turn")
    left = F.col("allowance") - F.sum("n_tokens").over(by_turn) + F.col("n_tokens")
    last_blocks = blocks.withColumn("left", left).filter(
        "`left` >= 0 AND `left` < n_tokens"
    )
    in_last_block = Lookup(
        last_blocks.select("source", "turn", "left"), ["source", "turn"]
    )

    rows = (
        in_last_block.attach_to(turns)
        .groupBy("source", "turn", "left", "ticket")
        .agg(spent)
    )
    by_ticket = Window.partitionBy("source").orderBy("ticket")
    halfway = F.sum("n_tokens").over(by_ticket) - F.col("n_tokens") / 2
    refused = rows.withColumn(
        "refused", F.when(halfway >= F.col("left"), F.col("ticket"))
    )
    first_refused = F.coalesce(F.min("refused"), F.lit(2**63 - 1)).alias("ticket")
    stops = refused.groupBy("source", "turn").agg(first_refused)
    return stops.select("source", F.struct("turn", "ticket").alias("stop"))


def _sample_documents(rows: DataFrame, target: MixTarget) -> DataFrame:
    def share_of_epoch(turn: Column) -> Column:
        return turn / 2.0**64 + 0.5

    whole_epochs = F.floor("epochs")
    before_stop = F.struct(_block_shuffle_key(whole_epochs, target), "ticket") < F.col(
        "stop"
    )
    copies = (whole_epochs + before_stop.cast("int")).cast("int")
    epoch = F.explode(F.when(copies > 0, F.sequence(F.lit(0), copies - 1)))
    progress = F.col("epoch") + share_of_epoch(
        _block_shuffle_key(F.col("epoch"), target)
    )
    position = progress / (
        whole_epochs + share_of_epoch(F.col("stop.turn")) + 1 / F.col("blocks")
    )
    drawn = rows.withColumn("epoch", epoch)
    return drawn.select("document", "n_tokens", "epoch", position.alias("position"))
