"""How much traffic flows through each page when visitors move at random along real steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.runs import hour_number
from tessera.operators.sessions import MAX_PAUSE_MINUTES
from tessera.sources.storage import materialize

FOLLOWED = 0.85
#: Ranks are done when no page's rank changed by more than this share in the rounds of one job.
#: Later rounds could change them by less than half as much again.
SETTLED = 2e-4
ROUNDS_PER_JOB = 8
#: Steps of one page that are handled together; busier pages are split.
STEPS_TOGETHER = 100_000


def page_steps(clean: DataFrame, max_pause_minutes: float = MAX_PAUSE_MINUTES) -> DataFrame:
    """How often visitors went from one url to the next: (url, next_url, steps).

    A step joins two requests of one address that follow each other (by time, then url) without a
    pause that ends the visit. Requests are ordered within one address and hour; the last of an
    hour leads to the first of the address's next hour.
    """
    requests = clean.select("ip", hour_number("timestamp").alias("_hour"), F.struct("timestamp", "url").alias("at"))
    order = Window.partitionBy("ip", "_hour").orderBy("at")
    inside = requests.select("at", F.lead("at").over(order).alias("next"))
    hours = requests.groupBy("ip", "_hour").agg(F.min("at").alias("first"), F.max("at").alias("at"))
    between = hours.select("at", F.lead("first").over(Window.partitionBy("ip").orderBy("_hour")).alias("next"))
    pause = F.unix_micros("next.timestamp") - F.unix_micros("at.timestamp")
    steps = inside.unionAll(between).where(pause <= int(max_pause_minutes * 60_000_000))
    return steps.groupBy(F.col("at.url").alias("url"), F.col("next.url").alias("next_url")).agg(F.count("*").alias("steps"))


def page_flow_rank(clean: DataFrame) -> DataFrame:
    """One row per url: the steps that leave it and its rank, the share of time a visitor spends there
    who follows a real step with a chance of 0.85 and else, or at a dead end, picks any page.

    What dead ends and free picks spread over all pages is the same for each, so it only scales the
    ranks. They are therefore worked out as ``x = 1 + 0.85 * (inflow of x)`` and scaled to add up to 1
    at the end, which needs no total in between. Several rounds run as one job; its result is
    written under the shared checkpoint folder.
    """
    counted = clean.groupBy("url").agg(F.count("*").alias("requests"))
    steps = materialize(page_steps(clean), "page-steps")
    reloads = F.sum(F.when(F.col("url") == F.col("next_url"), F.col("steps")).otherwise(0))
    leaving = steps.groupBy("url").agg(
        F.sum("steps").alias("steps_out"), F.count("*").alias("targets"),
        # What a page passes to itself, round after round, adds up to this factor.
        (1 / (1 - FOLLOWED * reloads / F.sum("steps"))).alias("factor"),
    )
    # Numbers stand for the urls while ranks are worked out.
    pages = counted.join(leaving, "url", "left").select(
        F.monotonically_increasing_id().alias("page"), "url", "requests", F.coalesce("steps_out", F.lit(0)).alias("steps_out"),
        F.coalesce(F.floor(F.col("targets") / STEPS_TOGETHER), F.lit(-1)).alias("last_part"),  # -1: a dead end
        F.coalesce("factor", F.lit(1.0)).alias("factor"),
    )
    pages = materialize(pages, "pages")
    numbered = steps.join(pages, "url").join(pages.select(F.col("url").alias("next_url"), F.col("page").alias("next")), "next_url")
    share = FOLLOWED * F.col("steps") / F.col("steps_out")
    part = F.pmod(F.xxhash64("next"), F.col("last_part") + 1)
    moves = materialize(numbered.where("page <> next").select("page", part.alias("part"), "next", share.alias("share")), "page-moves")

    # A page's share of all requests is close to its rank.
    total = pages.agg(F.count("*").alias("pages"), F.sum("requests").alias("requests")).first()
    guess = F.col("requests") * (total.pages / (1 - FOLLOWED) / (total.requests or 1))
    ranks = pages.select("page", "last_part", guess.alias("x"))
    base = pages.select("page", "last_part", "factor", F.lit(1.0).alias("flow"))
    while True:
        before = ranks
        for _ in range(ROUNDS_PER_JOB):
            spread = ranks.where("last_part >= 0").select("page", "x", F.explode(F.sequence(F.lit(0), "last_part")).alias("part"))
            flows = moves.join(spread, ["page", "part"]).select(F.col("next").alias("page"), (F.col("share") * F.col("x")).alias("flow"))
            inflow = base.unionByName(flows, allowMissingColumns=True).groupBy("page")
            ranks = inflow.agg(F.max("last_part").alias("last_part"), (F.max("factor") * F.sum("flow")).alias("x"))
        ranks = materialize(ranks.join(before.select("page", F.col("x").alias("old")), "page"), "page-ranks")
        now = ranks.agg(
            F.max(F.abs(F.col("x") / F.col("old") - 1)).alias("change"), F.sum("x").alias("whole"),
            F.sum(F.when(F.col("last_part") >= 0, F.col("x")).otherwise(0)).alias("moving"),
        ).first()
        if (now.change or 0) <= SETTLED:
            break
        # The sum of all settles last, but it follows from the pages' proportions.
        scale = total.pages / (now.whole - FOLLOWED * now.moving)
        ranks = ranks.select("page", "last_part", (F.col("x") * scale).alias("x"))
    return pages.join(ranks.select("page", "x"), "page").select("url", "steps_out", (F.col("x") / now.whole).alias("rank"))
