"""Mixing of sources to target weights by iterative proportional fitting.

Tokens are counted per cell of source, language and topic.  Cell weights are raked to the
target share of every source, language and topic in turn, and documents are then sampled
with the ratio of fitted to present tokens in their cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelhouse.llm.scratch import Scratch
from parcelhouse.sources.tables import read_input

MARGINS = ("source", "lang", "topic")
KEEP_SHARE = 0.8
TEMPERING = 0.7
# Fitting ends when this share of the tokens is left in the wrong values, or stays there.
TOLERANCE = 0.002


def topic_of(text: Column) -> Column:
    """A coarse topic by form: notes, tables and records, listings with markup, or prose."""
    size = F.char_length(text)
    figures = size - F.char_length(F.translate(text, "0123456789|;=", ""))
    marks = size - F.char_length(F.translate(text, "{}<>[]()#*%$&@/\\", ""))
    return (
        F.when(text.isNull() | (size < 200), "notes")
        .when(figures > 0.05 * size, "records")
        .when(marks > 0.03 * size, "markup")
        .otherwise("prose")
    )


def count_tokens(text: Column) -> Column:
    """Words between spaces, at least one."""
    return F.coalesce(F.size(F.split(text, " ")), F.lit(1)).cast("double")


def tempered_targets(cells: DataFrame, margin: str, power: float = TEMPERING) -> DataFrame:
    """Target share per value of ``margin``: its share of tokens to a power below one, so
    that large values give way to small ones."""
    raised = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))
    return raised.join(raised.agg(F.sum("share").alias("all"))).select(margin, (F.col("share") / F.col("all")).alias("share"))


def share_out(rows: DataFrame, out: str, amount: Column, weight: str, most: str, by: Sequence[str] = ()) -> DataFrame:
    """``rows`` with the column ``out``: ``amount`` shared out by ``weight``, at most ``most`` each.

    What a row cannot take goes to the others of its group ``by``, so the whole amount is
    given unless all of them are full.  Rows without weight get nothing.
    """
    group = Window.partitionBy(*by)
    # Rows fill up in the order of most / weight.  Taking any others as full gives a lower level.
    open_rows = group.orderBy(F.try_divide(most, weight).desc_nulls_first())
    left = amount - F.sum(most).over(group) + F.sum(most).over(open_rows)
    levels = rows.withColumn("level", F.try_divide(left, F.sum(weight).over(open_rows)))
    given = F.coalesce(F.col(weight) * F.max("level").over(group), F.lit(0.0))
    return levels.withColumn(out, F.least(F.col(most), given)).drop("level")


def misplaced(fitted: DataFrame, margins: Sequence[str]) -> float:
    """How many tokens the values of all ``margins`` have above or below their goals."""
    parts = [F.struct(F.lit(m).alias("margin"), F.col(m).cast("string").alias("value"), "fitted", F.col(f"goal_{m}").alias("goal")) for m in margins]
    values = fitted.select(F.inline(F.array(*parts))).groupBy("margin", "value").agg((F.sum("fitted") - F.first("goal")).alias("off"))
    return values.agg(F.sum(F.abs("off"))).first()[0] or 0.0


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep_share: float, scratch: Scratch, tolerance: float = TOLERANCE) -> DataFrame:
    """``cells`` (margins, tokens) with the column ``fitted``, the tokens to keep.

    Each round scales the cells to the target of every margin.  A value short of its
    target gives all it has, and the others make up for it; so do the cells of a value.
    Rounds go on until at most ``tolerance`` of the tokens are misplaced, or until a round
    mends less than a tenth of that, as when no cells can meet all targets at once.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    fitted = cells.withColumn("fitted", F.col("tokens") * keep_share)
    for margin, target in targets.items():
        held = cells.groupBy(F.col(margin).alias("value")).agg(F.sum("tokens").alias("held"))
        shares = held.join(target, F.col("value").eqNullSafe(F.col(margin)), "left").select("value", "held", F.coalesce("share", F.lit(0.0)).alias("share"))
        goals = share_out(shares, f"goal_{margin}", F.lit(total * keep_share), "share", "held").drop("held", "share")
        fitted = fitted.join(goals, F.col(margin).eqNullSafe(F.col("value"))).drop("value")
    fitted = scratch.keep(fitted, "fitted-0")
    off, before, n = misplaced(fitted, [*targets]), float("inf"), 0
    while off > tolerance * total * keep_share and off < 0.9 * before:
        n += 1
        for margin in targets:
            fitted = share_out(fitted, "fitted", F.col(f"goal_{margin}"), "fitted", "tokens", [margin])
        fitted = scratch.keep(fitted, f"fitted-{n}")
        scratch.drop(f"fitted-{n - 1}")
        off, before = misplaced(fitted, [*targets]), off
    return fitted.select(*cells.columns, "fitted")


def _mixed(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    margins: Sequence[str] = ("source", "lang"),
    targets: dict[str, DataFrame] | None = None,
    keep_share: float = KEEP_SHARE,
) -> DataFrame:
    """The rows of ``docs`` as the struct ``row``, and ``mix`` as :func:`mix_documents` gives it."""
    scratch = Scratch(docs.sparkSession, "mix")
    own = {m: F.col(m).cast("string").alias(m) for m in margins}
    measured = docs.select(*own.values(), topic_of(F.col(text)).alias("topic"), count_tokens(F.col(text)).alias("tokens"))
    names = [*margins, "topic"]
    cells = scratch.keep(measured.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "cells")
    fitted = rake(cells, targets or {m: tempered_targets(cells, m) for m in names}, keep_share, scratch)
    odds = fitted.select(F.xxhash64(*[F.coalesce(F.concat(F.lit("="), m), F.lit("")) for m in names]).alias("cell"), (F.col("fitted") / F.col("tokens")).alias("probability"))
    rows = docs.select(F.struct("*").alias("row"), *own.values(), topic_of(F.col(text)).alias("topic"), F.col(key).alias("key"), F.col(text).alias("text"))
    rows = rows.withColumn("cell", F.xxhash64(*[F.coalesce(F.concat(F.lit("="), m), F.lit("")) for m in names]))
    draw = F.pmod(F.xxhash64("key", "text"), F.lit(1 << 40)) / float(1 << 40)
    mix = F.struct("topic", count_tokens(F.col("text")).alias("tokens"), "probability", (draw < F.col("probability")).alias("kept"))
    return rows.join(odds, "cell").select("row", mix.alias("mix"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with the struct ``mix``: topic, tokens, probability, and whether it is kept.

    It replaces a column of that name.  Options: ``key``, ``text``, ``margins`` (columns),
    ``keep_share``, and ``targets``, which gives per margin (the named columns and "topic") a
    table of its values and their share; by default shares are tempered.  Null is a value like
    any other.  Of values without a target nothing is kept.  The choice depends on the key and
    text alone, so a rerun keeps the same documents.
    """
    return _mixed(docs, **options).select(*[F.col(f"row.`{c}`") for c in docs.columns if c != "mix"], "mix")


def sample_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that :func:`mix_documents` keeps, with all their own columns."""
    return _mixed(docs, **options).where("mix.kept").select("row.*")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its probability and the decision for a mix of 80 % of all tokens."""
    mixed = mix_documents(read_input(spark, base_dir, "documents"))
    return mixed.select("doc_id", "source", "lang", "mix.*")
