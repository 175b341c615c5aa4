"""Mixing a corpus to target token shares by iterative proportional fitting, also called raking.

Targets are set for each source, language and topic on its own, but a document belongs to one of
each. So the tokens are summed per combination, and the weights of these cells are scaled to one
margin after the other until all hold (Deming and Stephan, 1940). A cell's weight is then the
probability with which its documents are drawn. Everything is a DataFrame expression.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerprep.functions.columns import ColumnOrName, as_column, as_text
from ledgerprep.llm.corpus import (
    text_or_empty,
    deterministic_uniform,
    with_lookup_columns,
)
from ledgerprep.operators.skew import broadcast_if_small, lookup_join
from ledgerprep.sources.workspace import materialise_observed

# Telltale strings of a few kinds of content, for corpora without a topic column.
TOPIC_KEYWORDS = {
    "legal": ("License", "license", "Copyright", "©"),
    "technical": (" = ", "{", "://"),
    "listing": (" | ", "\n- ", "\n* "),
}

# After this many sweeps the weights are stored, which cuts the lineage, and tested for convergence.
_ITERATIONS_PER_JOB = 5
# A table of up to this many cells is raked in one partition, which saves a shuffle per step.
CELLS_PER_TASK = 1_000_000
# Keeps the weights of levels that cannot reach their target from overflowing.
_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class Margin:
    """A property of documents, with the share of the tokens that each of its levels should get.

    ``shares`` gives them by level, in any unit; levels that it leaves out get none. Without it a
    level's share follows its tokens to the power ``exponent``: 1 keeps the present shares, 0 makes
    them equal. Levels are compared as text, and null is a level like any other.
    """

    level: ColumnOrName
    shares: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self):
        if self.shares is not None and min(self.shares.values(), default=-1) < 0:
            raise ValueError("shares must name a level, and none may be negative")

    def share_of(self, level: Column, tokens: Column) -> Column:
        """A level's share before all are scaled to a sum of one."""
        if self.shares is None:
            return F.pow(tokens, self.exponent)
        named = {
            name: float(share)
            for name, share in self.shares.items()
            if name is not None
        }
        table = F.map_from_arrays(F.lit(list(named)), F.lit(list(named.values())))
        listed = F.try_element_at(table.cast("map<string, double>"), level)
        of_null = float(self.shares.get(None, 0))
        return F.when(level.isNull(), of_null).otherwise(F.coalesce(listed, F.lit(0.0)))


def word_count() -> Column:
    """The words of ``text``, which stand in for its tokens."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("bigint")


def keyword_topic(keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS) -> Column:
    """The first topic that has a keyword in ``text``, else ``general``."""
    found = (
        F.when(reduce(or_, map(F.col("text").contains, words)), topic)
        for topic, words in keywords.items()
    )
    return F.coalesce(*found, F.lit("general"))


def tempered_margins(topic: ColumnOrName) -> list[Margin]:
    """Flatten the sources strongly and the languages mildly, and hold the topics as they are."""
    return [Margin(topic), Margin("lang", exponent=0.7), Margin("source", exponent=0.5)]


def mix_documents(
    docs: DataFrame,
    margins: Sequence[Margin],
    token_share: float = 0.6,
    tokens: ColumnOrName | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's calibrated ``probability``, and whether it is ``sampled``.

    In expectation the sample has ``token_share`` of all ``tokens``, by default :func:`word_count`,
    and meets all margins. No document is drawn twice, so a level with too few tokens for its target
    is kept whole and falls short. Where margins conflict, the last one prevails. This runs jobs.

    Null or negative token counts are 0. Such documents are drawn like the rest of their cell, and
    never if one of their levels has no tokens at all. The draw depends on ``doc_id`` and ``seed``
    alone, so rows that share an id, or lack one, share it.
    """
    tokens = F.greatest(word_count() if tokens is None else as_column(tokens), F.lit(0))
    levels = {f"level_{n}": as_text(margin.level) for n, margin in enumerate(margins)}
    labelled = docs.select(*levels.values(), tokens).toDF(*levels, "n")
    cells, seen = materialise_observed(
        labelled.groupBy(*levels).agg(F.sum("n").cast("double").alias("tokens")),
        cells=F.count("*"),
        tokens=F.sum("tokens"),
    )
    aimed = cells.withColumn("weight", F.lit(float(token_share)))
    for name, margin in zip(levels, margins):
        targets = _allocate_token_budget(
            cells, name, margin, token_share * (seen["tokens"] or 0)
        )
        aimed = lookup_join(aimed, broadcast_if_small(targets, seen["cells"]), [name])
    raked = rake(aimed, list(levels), seen["cells"])
    return with_lookup_columns(
        docs,
        broadcast_if_small(
            raked.select(*levels, _sampling_probability().alias("p")), seen["cells"]
        ),
        levels,
        lambda cell: {
            "probability": cell["p"],
            "sampled": deterministic_uniform(f"mixing {seed}", "doc_id") < cell["p"],
        },
    )


def rake(
    cells: DataFrame,
    levels: Sequence[str],
    cell_count: int,
    tolerance: float = 1e-4,
    max_sweeps: int = 50,
) -> DataFrame:
    """Scale the ``weight`` of cells until the ``tokens`` drawn per level meet ``<level>_target``.

    It ends when a sweep over all margins moves no probability by more than ``tolerance``, or after
    ``max_sweeps``, as conflicting margins may never settle.
    """
    before = _sampling_probability()
    steps = [_scale_to_target(level) for level in levels]
    for _ in range(0, max_sweeps, _ITERATIONS_PER_JOB):
        if cell_count <= CELLS_PER_TASK:
            cells = cells.repartition(1)
        for _ in range(_ITERATIONS_PER_JOB):
            cells = cells.withColumn("before", before)
            for weight in steps:
                cells = cells.withColumn("weight", weight)
        moved = F.max(F.abs(_sampling_probability() - F.col("before")))
        cells, seen = materialise_observed(cells, moved=moved)
        if (seen["moved"] or 0) <= tolerance:
            break
    return cells


def _sampling_probability() -> Column:
    return F.least("weight", F.lit(1.0))


def _scale_to_target(level: str) -> Column:
    """The weight of a cell, scaled with all of its level towards that level's target.

    Cells that are drawn whole do not respond, so the others have to move further. That longer step
    is taken only up to a doubling or halving, beyond which it might overshoot.
    """
    weight = F.col("weight")
    target = F.col(f"{level}_target")
    peers = Window.partitionBy(level)
    own = F.col("tokens") * _sampling_probability()
    drawn = F.sum(own).over(peers)
    movable = F.sum(F.when(weight < 1, own)).over(peers)
    plain = F.coalesce(F.try_divide(target, drawn), F.lit(0.0))
    longer = F.coalesce(1 + F.try_divide(target - drawn, movable), plain)
    factor = F.when(longer.between(0.5, 2), longer).otherwise(plain)
    return F.least(factor * weight, F.lit(_MAX_WEIGHT))


def _allocate_token_budget(
    cells: DataFrame, level: str, margin: Margin, budget: float
) -> DataFrame:
    """The budget of tokens, divided among the levels that have any."""
    present = (
        cells.groupBy(level).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0")
    )
    shares = present.select(
        level, margin.share_of(F.col(level), F.col("tokens")).alias("share")
    )
    target = budget * F.try_divide("share", shares.agg(F.sum("share")).scalar())
    return shares.select(level, target.alias(f"{level}_target"))
