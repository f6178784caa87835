"""Judge web addresses by the reputation of their host.

A host with a few labelled pages says little by itself. Its share of good
pages is therefore shrunk towards that of its registered domain, which is
shrunk towards that of its suffix, which is shrunk towards that of all pages.
Each level has a beta-binomial prior: its mean comes from the level above, and
how strongly it pulls is estimated from how much the groups of that level
differ. A host is blocked when even a high estimate of its share is too low.

Short lists of rules come first: where a rule fits an address, it decides.

Everything runs as Spark SQL expressions. Pages are counted by host before
anything is joined, so a host with a third of all pages is one row there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketmine.session import written

ALLOW, BLOCK = "allow", "block"
#: Common suffixes of two labels, below which names are registered.
SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDED = ("host", "path", "rule", "verdict", "good_share", "highest_share")


def host_of(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The text from the end of the host to the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits the host or one above it and starts the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, start = rule[:rule.index("/")], rule[rule.index("/"):]
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, rule).otherwise(found)
    return found


def _levels(host: Column, suffixes) -> dict[str, Column]:
    """The suffix and the registered domain of a host, without user names and ports."""
    name = F.regexp_replace(host, r"(?s)\A.*@|:\d*\z", "")
    last_two = F.substring_index(name, ".", -2)
    long = last_two.isin(*suffixes) if suffixes else F.lit(False)
    return {"suffix": F.when(long, last_two).otherwise(F.substring_index(name, ".", -1)),
            "domain": F.when(long, F.substring_index(name, ".", -3)).otherwise(last_two)}


def _shrink(groups: DataFrame) -> DataFrame:
    """Add ``a`` and ``b``, the beta posterior of each group's share, from ``good``, ``labelled`` and the prior ``mean``.

    Groups that differ from their prior means by no more than chance explains
    get a strong prior; groups that differ widely keep their own shares.
    """
    n, m = F.col("labelled").cast("double"), F.col("mean")
    chance = m * (1 - m)
    beyond, most = groups.agg(F.sum((F.col("good") - n * m) ** 2 - n * chance), F.sum(n * (n - 1) * chance)).first()
    likeness = min(max(beyond / most if most else 0.0, 0.001), 0.999)
    weight = 1 / likeness - 1
    return groups.withColumn("a", m * weight + F.col("good")).withColumn(
        "b", (1 - m) * weight + F.col("labelled") - F.col("good"))


def host_reputation(hosts: DataFrame, suffixes=SUFFIXES, deviations: float = 2.0) -> DataFrame:
    """Add to each ``host`` with its ``good`` of ``labelled`` pages the estimated ``good_share`` and ``highest_share``.

    ``highest_share`` lies ``deviations`` standard deviations of the posterior
    above the mean. Hosts without labelled pages get what their domain suggests.
    """
    hosts = written(hosts.select("host", "good", "labelled", *(c.alias(n) for n, c in _levels(F.col("host"), suffixes).items())),
                    "hosts")
    total = F.struct(F.sum("good").alias("good"), F.sum("labelled").alias("labelled"))
    good, labelled = hosts.select(total.alias("t")).select("t.*").first()
    mean = ((good or 0) + 1) / ((labelled or 0) + 2)
    above = None
    for keys in (["suffix"], ["suffix", "domain"], ["suffix", "domain", "host"]):
        groups = hosts.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled"))
        groups = groups.withColumn("mean", F.lit(mean)) if above is None else groups.join(above, keys[:-1])
        level = written(_shrink(groups), "reputation")
        above = level.select(*keys, (F.col("a") / (F.col("a") + F.col("b"))).alias("mean"))
    weight = F.col("a") + F.col("b")
    share = F.col("a") / weight
    return level.select("host", share.alias("good_share"),
                        F.least(F.lit(1.0), share + deviations * F.sqrt(share * (1 - share) / (weight + 1))).alias("highest_share"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, url: str = "url", good: str = "good", rules: dict[str, str] | None = None,
               least_share: float = 0.5, suffixes=SUFFIXES, deviations: float = 2.0) -> DataFrame:
    """``pages`` with ``host``, ``path``, the fitting ``rule`` or null, the ``verdict``, and the host's shares.

    ``outcomes`` are labelled pages: their ``url`` and whether they were
    ``good`` (boolean; null counts as no label). ``rules`` maps ``host/path``
    to ``allow`` or ``block``. Without a rule, an address is blocked when its
    host's ``highest_share`` of good pages is below ``least_share``.

    Every row of ``pages`` is returned, repeated ones too. Null addresses and
    those without ``://`` have an empty host and path and are judged like the
    pages of one host. Columns of ``pages`` named like an added one are
    replaced. Without any outcome all hosts are allowed.
    """
    host = host_of(F.col(url)).alias("host")
    verdict = F.col(good).cast("boolean")
    seen = pages.select(host, F.lit(None).cast("boolean").alias("good")).union(outcomes.select(host, verdict))
    counts = seen.groupBy("host").agg(F.count_if("good").alias("good"), F.count("good").alias("labelled"))
    known = host_reputation(counts, suffixes, deviations).select(F.col("host").alias("known_host"), "good_share", "highest_share")
    row = pages.select(F.struct("*").alias("page"), host, path_of(F.col(url)).alias("path"))
    judged = row.join(known, F.col("host") == F.col("known_host"), "left")
    rule = fitting_rule(F.col("host"), F.col("path"), rules or {})
    by_host = F.when(F.col("highest_share") < least_share, BLOCK).otherwise(ALLOW)
    by_rule = F.lit(None).cast("string")
    for name, what in (rules or {}).items():
        by_rule = F.when(F.col("rule") == name, what).otherwise(by_rule)
    kept = [F.col("page")[c].alias(c) for c in pages.columns if c not in ADDED]
    return judged.withColumn("rule", rule).withColumn("verdict", F.coalesce(by_rule, by_host)).select(*kept, *ADDED)
