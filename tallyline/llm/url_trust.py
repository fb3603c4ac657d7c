"""Judge page addresses by rules and, where none fits, by trust that spreads over links between hosts.

Pages that a rule allows or blocks make their hosts seeds.  Trust flows from allowed seeds along links,
as a page links to what it trusts; distrust flows from blocked seeds against the links, to the hosts
that point at them.  Both are personalised PageRanks over the host graph, repeated until they hardly change.  A host
is blocked if it has gathered more distrust than trust, and not just a trace of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.sources.tables import shared_folder, stored

#: Verdict, host and start of the path.  A rule also covers the host's subdomains; the longest fitting one counts.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
DAMPING = 0.7
#: Trust and distrust are settled when the rounds between two checks move less than this share of either.
SETTLED = 1e-6
ROUNDS_BETWEEN_CHECKS = 5
#: A host is blocked if its distrust exceeds its trust this many times.
DISTRUST_RATIO = 1.0
#: Distrust worth less than this part of one blocked page blocks nothing.
LEAST_DISTRUST = 0.01

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINKED_HOST = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def lowered(text: Column) -> Column:
    """The text with A-Z in lower case and everything else as it is."""
    return F.translate(text, _CAPITALS, _SMALL)


def with_address(pages: DataFrame) -> DataFrame:
    """Add host and path of ``url``; both are empty for NULL and for text without ``://``."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.col("url").substr(at + 3, F.length("url"))).otherwise("")
    return pages.withColumn("host", lowered(F.regexp_extract(rest, r"^[^/?#]*", 0))).withColumn("path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def fitting_rule(rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of rule and verdict, or NULL."""
    fits = [F.lit(None).cast("struct<rule:string,verdict:string>")]
    for verdict, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        covered = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fits.append(F.when(covered & F.col("path").startswith(path), F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits[1:], fits[0])


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links between hosts: source, target and how many pages hold one.

    A host and the host it is a subdomain of count as linking to each other once, if both have pages: suffixes
    under which anyone can register a name, such as ``co.uk``, tie nobody together.
    """
    target = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST), F.lit(1))))
    linked = pages.where("host <> ''").select(F.col("host").alias("source"), target.alias("target"))
    linked = linked.select("source", lowered(F.col("target")).alias("target")).where("source <> target")
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    family = pages.select("host", parent.alias("parent")).distinct().where("parent <> ''")
    family = family.join(pages.select(F.col("host").alias("parent")).distinct(), "parent", "left_semi").select("host", "parent")
    linked = linked.groupBy("source", "target").agg(F.count("*").alias("pages"))
    return linked.union(family.select("host", "parent", F.lit(1))).union(family.select("parent", "host", F.lit(1))).groupBy("source", "target").agg(F.sum("pages").alias("pages"))


def host_trust(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, rounds: int | None = None) -> DataFrame:
    """Spread the seeds' trust along and their distrust against the links: host, trust, distrust.

    ``seeds`` has host, trust and distrust, each of the two with a sum of at most 1.  Without a number of ``rounds``
    the scores spread until they are settled; every round moves at most ``damping`` times what the one before moved.
    """
    folder = shared_folder(seeds.sparkSession, "host-trust")
    forward = links.select(F.col("source").alias("from"), F.col("target").alias("to"), "pages", F.lit(1).alias("trusting"))
    against = links.select(F.col("target").alias("from"), F.col("source").alias("to"), "pages", F.lit(0).alias("trusting"))
    flows = forward.union(against)
    outflow = flows.groupBy("from", "trusting").agg(F.sum("pages").alias("all"))
    flows = stored(flows.join(outflow, ["from", "trusting"]).select("from", "to", "trusting", (F.col("pages") / F.col("all")).alias("share")), f"{folder}/links")
    start = seeds.select("host", *[(F.col(c) * (1 - damping)).alias(c) for c in ("trust", "distrust")])

    def spread(state: DataFrame) -> DataFrame:
        sent = state.join(flows, F.col("host") == F.col("from"))
        moved = [(F.col(c) * F.col("share") * damping * (F.col("trusting") == flag).cast("int")).alias(c) for c, flag in (("trust", 1), ("distrust", 0))]
        return sent.select(F.col("to").alias("host"), *moved).union(start).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))

    state, done = seeds, 0
    while rounds is None or done < rounds:
        before, steps = state, ROUNDS_BETWEEN_CHECKS if rounds is None else min(ROUNDS_BETWEEN_CHECKS, rounds - done)
        for _ in range(steps):
            state = spread(state)
        done += steps
        state = stored(state, f"{folder}/{done}")
        change = state.union(before.select("host", -F.col("trust"), -F.col("distrust"))).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        moved = change.agg(F.sum(F.abs("trust")), F.sum(F.abs("distrust"))).first()
        if rounds is None and max(x or 0 for x in moved) < SETTLED:
            break
    return state


def judged(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, ratio: float = DISTRUST_RATIO) -> DataFrame:
    """Judge every row of ``pages(page_id, url, html)``: page_id, host, path, rule, verdict, trust, distrust.

    Without a fitting rule (``rule`` is NULL) the host's trust decides.  The scores are shares of all trust and distrust.  Hosts that neither trust nor
    distrust reached, and pages without a host, are allowed.
    """
    folder = shared_folder(pages.sparkSession, "url-trust")
    pages = with_address(pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string")))
    ruled = pages.withColumn("fit", fitting_rule(rules))
    counts = ruled.where("host <> ''").groupBy("host").agg(*[F.count(F.when(F.col("fit.verdict") == v, 1)).alias(v) for v in ("allow", "block")])
    counts = stored(counts, f"{folder}/hosts")
    totals = counts.agg(F.sum("allow").alias("allowed"), F.sum("block").alias("blocked")).first()
    seeds = counts.select("host", (F.col("allow") / F.lit(totals["allowed"] or 1)).alias("trust"), (F.col("block") / F.lit(totals["blocked"] or 1)).alias("distrust"))
    trust = host_trust(seeds, host_links(pages))
    enough = F.col("distrust") * F.lit(totals["blocked"] or 1) >= LEAST_DISTRUST
    verdict = F.when((F.col("distrust") > ratio * F.col("trust")) & enough, "block").otherwise("allow")
    return ruled.join(trust, "host", "left").select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", verdict).alias("verdict"), "trust", "distrust")
