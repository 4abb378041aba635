"""Allow and block rules for web addresses, looked up by hash.

A rule names a host and the beginning of a path.  Instead of trying every rule
on every address, each address is written out as all the rules that could match
it: its host and the host's parents, each with the beginnings of its path.  These
expressions meet the rules in an ordinary join on a short piece of their hashes;
the full digests then confirm a match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8
DEFAULT_VERDICT = "allow"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host of an address, A-Z in lower case, and its path; both empty without `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule and verdict for the url of every page.

    `pages` has page_id and url; `rules` has host, path and verdict (allow or
    block).  A rule fits its host and all subdomains when the address's path starts
    with the rule's.  The longest rule wins, then the one with the longer host, then
    block.  Returns page_id, host, path, rule (host and path, null if none fits) and
    verdict, which is allow where no rule fits.  One row per input row; a null url has an
    empty host and path.  Rules with a null in any column fit nothing.
    """
    rules = rules.select("host", "path", "verdict").dropna()
    limits = rules.agg(F.max(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))).first()
    labels, lengths = limits[0] or 0, sorted(limits[1])
    digest = F.sha2(F.concat_ws("\n", "rule_host", "rule_path"), 256)
    held = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    held = held.select(F.left(digest, F.lit(PREFIX_DIGITS)).alias("prefix"), digest.alias("rule_digest"), "verdict",
                       F.concat("rule_host", "rule_path").alias("rule"), F.length("rule_host").alias("host_length"))

    host, path = host_and_path(F.col("url"))
    named = pages.select("page_id", host.alias("host"), path.alias("path"))
    # Each address is looked up once, however many pages share it.
    wanted = named.distinct().withColumn("parts", F.split("host", r"\."))
    suffixes = F.expr(f"transform(sequence(1, least(size(parts), {labels})), n -> array_join(slice(parts, -n, n), '.'))") if labels else F.array().cast("array<string>")
    starts = F.expr(f"transform(filter(array({', '.join(map(str, lengths))}), n -> n <= length(path)), n -> left(path, n))") if lengths else F.array().cast("array<string>")
    tried = (wanted.select("host", "path", F.explode(suffixes).alias("rule_host"))
             .select("host", "path", "rule_host", F.explode(starts).alias("rule_path"))
             .select("host", "path", digest.alias("digest")).withColumn("prefix", F.left("digest", F.lit(PREFIX_DIGITS))))
    rank = F.struct(F.length("rule"), "host_length", F.col("verdict") == "block")
    found = tried.join(held, "prefix").where("digest = rule_digest").groupBy("host", "path").agg(
        F.max_by(F.struct("rule", "verdict"), rank).alias("best"))
    return named.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))
