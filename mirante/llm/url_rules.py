"""URL filters: listed host and path rules first, then rules mined from labelled URLs.

FP-growth finds combinations of tokens that rejected URLs share; how many other URLs have them gives their confidence.
Such a rule is kept when it is sure enough and no rule with one token less does as well. Rules are matched through an inverted
index: each stands under its rarest token, so a URL meets only rules that share a telling token with it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, run_dir

#: Token combinations must occur in so many rejected URLs, whatever the size of the table, and in rejected ones this often.
MIN_ROWS, MIN_CONFIDENCE = 20, 0.9
#: So many token combinations at most are sent to all executors to be counted; more are joined by shuffle.
BROADCAST_SETS = 500_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct lower-case words of the URL after its scheme; runs of digits are left out."""
    words = F.split(F.lower(F.regexp_extract(url, "(?s)://(.*)", 1)), "[^a-z0-9]+")
    return F.coalesce(F.array_distinct(F.filter(words, lambda w: w.rlike("[a-z]"))), F.array().cast("array<string>"))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``; null if none does.

    A rule such as ``example.org/en/`` fits its host and all subdomains when the path starts with the rule's. The list is
    compiled into one expression, so it is meant for hundreds of rules, not millions.
    """
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def sized(rows: DataFrame, most: int = BROADCAST_SETS) -> DataFrame:
    """A stored table marked for broadcast if it has at most ``most`` rows, else left to a shuffle join."""
    return F.broadcast(rows) if rows.count() <= most else rows


def mine_rules(labelled: DataFrame) -> DataFrame:
    """``tokens, confidence, support``: token combinations that mark rejected URLs.

    ``labelled``: ``url, bad`` (boolean). Null labels are left out; without any rejected URL there are no rules. Tokens
    that occur in exactly the same labelled URLs cannot be told apart: each may be a rule of its own, but in longer rules
    only the alphabetically first stands for them, which keeps long URLs that repeat from giving every combination of
    their tokens. A rule is dropped if leaving out one of its tokens gives one that is as sure.
    """
    rows = labelled.where(F.col("bad").isNotNull()).select(url_tokens(F.col("url")).alias("tokens"), "bad")
    total, bad = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("bad").cast("int")), F.lit(0))).first()
    if bad < MIN_ROWS:
        return rows.select("tokens", F.lit(0.0).alias("confidence"), F.lit(0.0).alias("support")).where(F.lit(False))
    spark, folder = labelled.sparkSession, run_dir(labelled.sparkSession, "url-rules")
    # Equal sums of two hashes over the URLs that have a token mean the same URLs.
    urls_with = [F.sum(F.xxhash64("tokens", F.lit(seed)).cast("decimal(20,0)")).alias(f"urls{seed}") for seed in (1, 2)]
    counts = rows.select("tokens", F.explode("tokens").alias("token"), "bad").groupBy("token").agg(
        F.count_if("bad").alias("rejected"), F.count_if(~F.col("bad")).alias("accepted"), *urls_with)
    # A token that every labelled URL has cannot change a rule's confidence.
    telling = F.col("rejected") + F.col("accepted") < total
    counts = materialize(spark, counts.where((F.col("rejected") >= MIN_ROWS) & telling), f"{folder}/tokens")

    confidence = F.col("rejected") / (F.col("rejected") + F.col("accepted"))
    single = counts.where(confidence >= MIN_CONFIDENCE).select(
        F.array("token").alias("tokens"), confidence.alias("confidence"), (F.col("rejected") / total).alias("support"))
    # A token that only rejected URLs have is a rule that no longer one can better, so it is not combined with others.
    unsure = materialize(spark, counts.where("accepted > 0").groupBy("rejected", "accepted", "urls1", "urls2").agg(F.min("token").alias("token")),
                         f"{folder}/unsure")
    unsure_tokens = sized(unsure.select("token", F.col("accepted").alias("seen")))
    items = rows.where("bad").withColumn("url", F.monotonically_increasing_id()).select("url", F.explode("tokens").alias("token")).join(
        unsure_tokens, "token").groupBy("url").agg(F.collect_list("token").alias("items"))
    items = materialize(spark, items, f"{folder}/items")
    n = items.count()
    if n < MIN_ROWS:
        return single
    model = FPGrowth(itemsCol="items", minSupport=(MIN_ROWS - 0.5) / n).fit(items)
    sets = materialize(spark, model.freqItemsets.select(F.array_sort("items").alias("set"), F.col("freq").alias("rejected")), f"{folder}/sets")

    # Accepted URLs look for sets under the token that fewest of them have.
    index = sets.select("set", F.explode("set").alias("token")).join(unsure_tokens, "token").groupBy("set").agg(
        F.min(F.struct("seen", "token"))["token"].alias("token"))
    if sets.count() <= BROADCAST_SETS:
        index = F.broadcast(index)
    accepted = rows.where(~F.col("bad")).groupBy("tokens").agg(F.count(F.lit(1)).alias("urls")).select("tokens", "urls", F.explode("tokens").alias("token"))
    accepted = accepted.join(index, "token").where(F.size(F.array_except("set", "tokens")) == 0).groupBy("set").agg(F.sum("urls").alias("accepted"))
    rules = sets.join(accepted, "set", "left").withColumn("accepted", F.coalesce("accepted", F.lit(0))).select(
        F.col("set").alias("tokens"), confidence.alias("confidence"), (F.col("rejected") / total).alias("support"))
    rules = materialize(spark, rules.where(F.col("confidence") >= MIN_CONFIDENCE), f"{folder}/rules")

    shorter = F.transform("tokens", lambda t: F.array_remove("tokens", t))
    covered = rules.where(F.size("tokens") > 1).select("tokens", "confidence", F.explode(shorter).alias("fewer")).join(
        rules.select(F.col("tokens").alias("fewer"), F.col("confidence").alias("as_sure")), "fewer").where("as_sure >= confidence")
    longer = rules.where(F.size("tokens") > 1).join(covered.select("tokens").distinct(), "tokens", "left_anti")
    return longer.unionByName(single)


def matched_rules(urls: DataFrame, rules: DataFrame, id_col: str) -> DataFrame:
    """``id_col, mined_rule, confidence``: the surest mined rule of each URL that meets one."""
    spark = urls.sparkSession
    rules = materialize(spark, rules.select(F.array_sort("tokens").alias("_rule"), "confidence"), f"{run_dir(spark, 'url-rules')}/found")
    mark = F.broadcast if rules.count() <= BROADCAST_SETS else (lambda rows: rows)
    postings = urls.select(id_col, F.explode("tokens").alias("_token"), "tokens")
    frequency = postings.groupBy("_token").count().join(mark(rules.select(F.explode("_rule").alias("_token")).distinct()), "_token")
    index = rules.select("_rule", "confidence", F.explode("_rule").alias("_token")).join(frequency, "_token").groupBy(
        "_rule", "confidence").agg(F.min(F.struct("count", "_token"))["_token"].alias("_token"))
    hits = postings.join(mark(index), "_token").where(F.size(F.array_except("_rule", "tokens")) == 0)
    best = F.max(F.struct("confidence", F.array_join("_rule", " ").alias("mined_rule"))).alias("best")
    return hits.groupBy(id_col).agg(best).select(id_col, "best.mined_rule", "best.confidence")


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col, host, path, rule, verdict, mined_rule``: ``allow`` or ``block`` for every page.

    The longest listed rule decides; pages without one are blocked if a mined rule matches, else allowed. A null URL, or
    one without ``://``, has an empty host and path and is allowed. Rows that repeat an id get a row each; they share
    the mined rule that is surest for any of them.
    """
    base = pages.select(id_col, F.col(url_col).alias("url"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    base = base.withColumn("_listed", listed_rule(F.col("host"), F.col("path"), rules))
    mined = matched_rules(base.where(F.col("_listed").isNull()).select(id_col, url_tokens(F.col("url")).alias("tokens")),
                          mine_rules(labelled), id_col)
    verdict = F.coalesce("_listed.verdict", F.when(F.col("mined_rule").isNotNull(), "block").otherwise("allow"))
    return base.join(mined, id_col, "left").select(
        id_col, "host", "path", F.col("_listed.rule").alias("rule"), verdict.alias("verdict"),
        F.when(F.col("_listed").isNull(), F.col("mined_rule")).alias("mined_rule"))
