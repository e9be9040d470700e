"""URL filter: explicit rules first, then the reputation of the host.

A host's share of bad pages is estimated from labelled pages by a beta-binomial
model in levels. All labelled pages give the prior of a suffix (``net``), the
suffix that of a registered domain (``example.net``), and the domain that of a
host. A level's prior counts as many pages as the spread of the shares below it
says they agree (method of moments), so a host with few labelled pages leans on
its domain and one with many speaks for itself. A host is blocked when even the
lower posterior bound of its bad share exceeds ``limit``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentimill.llm.tables import LOWER, UPPER
from sentimill.storage import stored

# Labels that, before a country's two letters, form a suffix under which names are registered (``co.uk``, ``com.cn``).
REGISTRY_LABELS = (
    "ac", "co", "com", "edu", "go", "gob", "gouv", "gov", "govt", "gv", "id", "info", "ltd", "mil", "ne", "net", "nhs", "nom", "or", "org", "plc", "sch", "school",
)


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def suffix_of(host: Column, suffixes: Sequence[str] = ()) -> Column:
    """The part of a host below which names are registered.

    This is the longest of ``suffixes`` that the host ends in; else a registry
    label with a country's two letters; else the last label.
    """
    two = F.substring_index(host, ".", -2)
    found = F.when(two.rlike(rf"^({'|'.join(REGISTRY_LABELS)})\.[a-z][a-z]$"), two).otherwise(F.substring_index(host, ".", -1))
    for size in sorted({s.count(".") + 1 for s in suffixes}):
        end = F.substring_index(host, ".", -size)
        found = F.when(end.isin(*[s for s in suffixes if s.count(".") + 1 == size]), end).otherwise(found)
    return found


def domain_of(host: Column, suffix: Column) -> Column:
    """The registered name: the suffix and one label before it."""
    before = F.substring(host, F.lit(1), F.length(host) - F.length(suffix) - 1)
    return F.when(F.length(host) > F.length(suffix) + 1, F.concat_ws(".", F.substring_index(before, ".", -1), suffix)).otherwise(host)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule such as ``example.net/en/`` fits the host ``example.net`` and its
    subdomains where the path starts with ``/en/``. Rules are few; they are tried in turn.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _agreement(groups: DataFrame) -> float:
    """How many pages a prior counts for: from the spread of ``bad / n`` around ``prior``."""
    n, bad, prior = F.col("n"), F.col("bad"), F.col("prior")
    row = groups.agg(
        F.sum(n * (bad / n - prior) ** 2).alias("spread"),
        F.avg(prior * (1 - prior)).alias("noise"),
        F.sum(n).alias("total"),
        (F.sum(n * n) / F.sum(n)).alias("mean_size"),
        F.count(F.lit(1)).alias("k"),
    ).first()
    if not row["total"] or not row["noise"] or row["total"] <= row["mean_size"]:
        return 10.0
    share = (row["spread"] / row["noise"] - row["k"]) / (row["total"] - row["mean_size"])
    return min(1000.0, max(1.0, 1 / max(share, 1e-3) - 1))


def reputations(
    labelled: DataFrame, *, host: str = "host", bad: str = "bad", z: float = 1.645, suffixes: Sequence[str] = ()
) -> DataFrame:
    """One row per labelled host, domain and suffix: ``name``, ``n``, ``bad_share`` and its lower bound.

    ``labelled`` has one row per labelled page with ``bad`` 0 or 1; rows with a
    null label or an empty host are left out. Names without labels have no row. An
    empty table gives no rows. ``z`` is the bound's distance in standard deviations;
    ``suffixes`` are public suffixes that the usual rule does not know. ``labelled``
    is read once, to store its counts per host.
    """
    pages = labelled.select(F.col(host).alias("host"), F.col(bad).cast("double").alias("bad")).where("host <> ''").dropna()
    hosts = pages.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"))
    hosts = hosts.withColumn("suffix", suffix_of(F.col("host"), suffixes)).withColumn("domain", domain_of(F.col("host"), F.col("suffix")))
    hosts = stored(hosts, "host-counts")
    total = hosts.agg(F.sum("bad") / F.sum("n")).first()[0]
    parents = None
    found = []
    for level, above in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [level] if above is None else [above, level]
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if above is None:
            groups = groups.withColumn("prior", F.lit(total))
        else:
            groups = groups.join(parents, above)
        strength = _agreement(groups)
        share = (F.col("bad") + F.col("prior") * strength) / (F.col("n") + strength)
        groups = groups.withColumn("bad_share", share)
        deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("n") + strength + 1))
        found.append(groups.select(F.lit(level).alias("level"), F.col(level).alias("name"), "n", "bad_share", (F.col("bad_share") - z * deviation).alias("bound")))
        parents = groups.select(level, F.col("bad_share").alias("prior"))
    return stored(found[0].unionByName(found[1]).unionByName(found[2]), "reputations")


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Sequence[tuple[str, str]],
    *,
    url: str = "url",
    keep: Sequence[str] | None = None,
    limit: float = 0.5,
    suffixes: Sequence[str] = (),
) -> DataFrame:
    """``keep`` (default: all columns) of every page with ``host``, ``path``, ``rule``, ``verdict`` and ``bad_share``.

    A fitting rule decides; else the reputation of the host, or of the nearest
    level above it that has labels; ``allow`` where nothing is known, as for a null
    url or one without a host. ``suffixes`` as in ``reputations``. The new columns
    replace columns of the same name.
    """
    keep = list(pages.columns if keep is None else keep)
    known = reputations(labelled, suffixes=suffixes)
    bounds = {level: known.where(F.col("level") == level).select(F.col("name").alias(f"_{level}"), F.struct("bad_share", "bound").alias(f"_{level}_known")) for level in ("host", "domain", "suffix")}
    new = ("host", "path", "rule", "verdict", "bad_share")
    judged = pages.select(*[F.col(c).alias(f"k_{c}") for c in keep if c not in new], url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = judged.withColumns({"_host": F.col("host"), "_suffix": suffix_of(F.col("host"), suffixes)})
    judged = judged.withColumn("_domain", domain_of(F.col("host"), F.col("_suffix")))
    for level, table in bounds.items():
        judged = judged.join(table, f"_{level}", "left")
    judged = judged.withColumn("_known", F.coalesce("_host_known", "_domain_known", "_suffix_known"))
    judged = judged.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    reputation = F.when(F.col("_known.bound") > limit, "block").otherwise("allow")
    return judged.select(
        *[F.col(f"k_{c}").alias(c) for c in keep if c not in new],
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), reputation).alias("verdict"),
        F.col("_known.bad_share").alias("bad_share"),
    )
