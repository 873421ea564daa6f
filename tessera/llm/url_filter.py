"""Keep or drop urls: by host and path rules, and by two character models where no rule fits.

The urls that rules allow and those that rules block train one Markov model each over the
characters of the url. A model predicts a character from up to ``CONTEXT`` characters before it
and mixes the estimates of all context lengths, so contexts seen often speak for themselves and
rare ones lean on shorter ones. A url without a rule is blocked when its mean log-likelihood
ratio of allowed to blocked lies under a level that separates held-out urls of both kinds best.

Counts of character sequences lie in one array of ``SLOTS`` places for each kind, found by a hash;
training adds up all urls and shuffles at most that many sums for each task. Scoring is a
projection that reads the arrays in place: no join, no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"

#: Sequences share a slot when their hashes meet, which blurs both. A million slots hold the
#: sequences of up to four characters of most url collections apart.
SLOTS = 1 << 20
CONTEXT = 3
#: How many sightings of a context weigh as much as the estimate of the next shorter one.
SMOOTHING = 4.0
ALPHABET = 64.0
#: One url in so many is kept out of the counts to set the level between both kinds.
HELD_OUT = 5
#: Levels are tried at this distance (in nats for each character).
LEVEL_STEP = 0.02

ADDED = ("host", "path", "rule", "verdict", "url_score")


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """``counts``: one row with the arrays ``allow`` and ``block``; ``level``: the least mean
    log-likelihood ratio of an allowed url."""

    counts: DataFrame
    level: float


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")


def _until(text: Column, marks: str) -> Column:
    """``text`` up to the first of ``marks``."""
    return F.get(F.split(text, f"[{marks}]", 2), F.lit(0))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; '' without ``://``."""
    return F.coalesce(ascii_lower(_until(_after_scheme(url), "/?#")), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; '' without ``://``."""
    rest = _until(_after_scheme(url), "?#")
    return F.coalesce(F.when(F.instr(rest, "/") > 0, F.substr(rest, F.instr(rest, "/"))), F.lit(""))


def deciding_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (its text) and ``verdict``, or NULL."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda x: len(x.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def _sequences(url: Column) -> Column:
    """For the start of a url and each of its characters, the slots of the sequences of none to
    ``CONTEXT`` + 1 characters that end there. A closing mark counts as the last character."""
    letters = F.filter(F.split(ascii_lower(url), ""), lambda x: x != "")
    codes = F.concat(F.array_repeat(F.lit(-1), CONTEXT), F.transform(letters, F.ascii), F.array(F.lit(-2)))

    def ending(codes: Column, at: Column) -> Column:
        before = [F.get(codes, at - back) for back in range(CONTEXT + 1)]
        slots = [F.xxhash64(F.lit(size), *before[:size]) for size in range(CONTEXT + 2)]
        return F.array(*[F.pmod(x, F.lit(SLOTS)).cast("int") for x in slots])

    # The outer transform names the codes, which would otherwise be made anew for each place.
    places = F.transform(
        F.array(codes), lambda own: F.transform(F.sequence(F.lit(CONTEXT - 1), F.size(own) - 1), lambda at: ending(own, at))
    )
    return F.get(places, F.lit(0))


def _log_ratio(told: Column) -> Column:
    """Mean log-likelihood ratio for each character; ``told`` holds the ``counts`` of both kinds and
    the ``places`` of one url."""

    def chance(kind: str, at: Column) -> Column:
        counts, longer, shorter = told["counts"][kind], F.get(told["places"], at), F.get(told["places"], at - 1)
        estimate = F.lit(1 / ALPHABET)
        for size in range(CONTEXT + 1):
            seen, context = F.get(counts, F.get(longer, F.lit(size + 1))), F.get(counts, F.get(shorter, F.lit(size)))
            estimate = (seen + SMOOTHING * estimate) / (context + SMOOTHING)
        return estimate

    last = F.size(told["places"]) - 1
    total = F.aggregate(
        F.sequence(F.lit(1), last), F.lit(0.0), lambda sum_, at: sum_ + F.ln(chance(ALLOW, at)) - F.ln(chance(BLOCK, at))
    )
    return F.when(last > 1, total / last).when(last == 1, 0.0)


def with_url_score(urls: DataFrame, counts: DataFrame, url: str, name: str) -> DataFrame:
    """Replace the column ``url`` by ``name``: its mean log-likelihood ratio of allowed to blocked.

    NULL stays NULL; a url without characters scores 0. The counts reach the tasks as one value and
    are read in place. For that the optimizer has to merge both projections, which it does as long
    as the second one uses the counts and the url once.
    """
    told = F.struct(F.col("_counts").alias("counts"), _sequences(F.col(url)).alias("places"))
    columns = [F.col(f"`{x}`") for x in urls.columns if x != url]
    with_counts = urls.select(*columns, url, counts.select(F.struct(ALLOW, BLOCK)).scalar().alias("_counts"))
    return with_counts.select(*columns, F.get(F.transform(F.array(told), _log_ratio), F.lit(0)).alias(name))


def _count(urls: DataFrame) -> DataFrame:
    """One row: for each kind, how often the sequences of each slot occur in ``urls`` (url, verdict)."""
    sequences = urls.dropna().select("verdict", F.explode(F.flatten(_sequences(F.col("url")))).alias("slot"))
    seen = sequences.groupBy("slot").agg(*[F.count_if(F.col("verdict") == x).alias(x) for x in (ALLOW, BLOCK)])
    # One row for each slot of the fixed number, so that a slot is a place in the array.
    every = urls.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot")).join(seen, "slot", "left")
    row = F.struct("slot", *[F.coalesce(x, F.lit(0)).cast("float").alias(x) for x in (ALLOW, BLOCK)])
    slots = every.agg(F.sort_array(F.collect_list(row)).alias("slots"))
    return slots.select(*[F.col(f"slots.{x}").alias(x) for x in (ALLOW, BLOCK)])


def _best_level(scored: DataFrame) -> float:
    """The level that tells the scored urls of both kinds apart best, the one nearest 0 of several."""
    kinds = [F.count_if(F.col("verdict") == x).alias(x) for x in (ALLOW, BLOCK)]
    steps = scored.groupBy(F.floor(F.col("score") / LEVEL_STEP).alias("step")).agg(*kinds)
    # The level 0 is tried in any case.
    steps = steps.unionByName(scored.sparkSession.range(1).select(F.lit(0).alias("step"), *[F.lit(0).alias(x) for x in (ALLOW, BLOCK)]))
    # Scores are bounded, so these are a few thousand rows at most.
    everywhere = Window.partitionBy(F.lit(0))
    below = everywhere.orderBy("step").rangeBetween(Window.unboundedPreceding, -1)
    lost, caught = (
        F.coalesce(F.try_divide(F.sum(x).over(below), F.sum(x).over(everywhere)), F.lit(0.0)) for x in (ALLOW, BLOCK)
    )
    best = steps.select("step", (lost - caught).alias("cost")).orderBy("cost", F.abs("step"), "step").first()
    return best["step"] * LEVEL_STEP


def fit_url_model(urls: DataFrame) -> UrlModel:
    """The model of urls with a known verdict: ``urls`` has the columns url and verdict.

    To a kind without any url, all characters are equally likely.
    """
    held_out = F.pmod(F.xxhash64("url", F.lit("level")), F.lit(HELD_OUT)) == 0
    counts = materialize(_count(urls.where(~held_out)), "url-counts")
    return UrlModel(counts, _best_level(with_url_score(urls.where(held_out), counts, "url", "score")))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", model: UrlModel | None = None) -> DataFrame:
    """Every row of ``pages`` with the url's host and path, the ``rule`` that decided (as text, or
    NULL), the ``verdict`` (allow or block) and ``url_score``, the model's score where no rule fits.

    Without a ``model``, one is learned from the urls of ``pages`` that rules decide. A NULL url or
    one without ``://`` has an empty host and path and no rule; the model judges a NULL url like an
    empty one. Columns of ``pages`` with the names of added ones are replaced.
    """
    address = F.coalesce(F.col(f"`{url}`"), F.lit(""))
    kept = [F.col(f"`{x}`") for x in pages.columns if x not in ADDED]
    parts = pages.select(*kept, address.alias("_url"), url_host(address).alias("host"), url_path(address).alias("path"))
    found = parts.withColumn("_found", deciding_rule(F.col("host"), F.col("path"), rules))
    if model is None:
        decided = found.where(F.col("_found").isNotNull())
        model = fit_url_model(decided.select(F.col("_url").alias("url"), F.col("_found.verdict").alias("verdict")))
    undecided = found.withColumn("_url", F.when(F.col("_found").isNull(), F.col("_url")))
    learned = F.when(F.col("url_score") >= model.level, ALLOW).otherwise(BLOCK)
    return with_url_score(undecided, model.counts, "_url", "url_score").select(
        *kept, "host", "path", F.col("_found.rule").alias("rule"),
        F.coalesce("_found.verdict", learned).alias("verdict"), "url_score",
    )


def keep_allowed(pages: DataFrame, rules: Sequence[Rule], url: str = "url", model: UrlModel | None = None) -> DataFrame:
    """The rows of ``pages`` whose url is allowed, columns unchanged."""
    whole = pages.select(F.struct(*[F.col(f"`{x}`") for x in pages.columns]).alias("page"), F.col(f"`{url}`").alias("url"))
    return judge_urls(whole, rules, "url", model).where(F.col("verdict") == ALLOW).select("page.*")
