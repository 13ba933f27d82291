"""Allow and block rules for URLs, applied by a sorted sweep over host names.

A host name turned round ("www.example.net" becomes "net.example.www.") puts a
domain and all its subdomains into one interval of the sorted names. Where an
interval begins or ends, the stack of rules whose domain covers the names from
there on changes. URLs and these changes are sorted together, and every URL
takes the last change before it: a sort-merge join of points with nested
ranges, without comparing each URL with each rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``block`` or ``allow`` for a host with its subdomains and all paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_key(host: str) -> str:
    return ".".join(reversed(host.split("."))) + "."


def stack_changes(rules: list[Rule]) -> list[tuple[str, list[Rule]]]:
    """Sorted (name, stack): from that turned name on, these rules' hosts are active, the longest rule first."""
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(host_key(rule.host), []).append(rule)
    # "/" follows "." in the order, so key[:-1] + "/" is the first name after all that begin with key.
    edges = sorted([(key, 1, key) for key in by_host] + [(key[:-1] + "/", 0, key) for key in by_host])
    stack: list[str] = []
    changes: dict[str, list[Rule]] = {}
    for name, begins, key in edges:
        if begins:
            stack.append(key)
        else:
            stack.remove(key)
        changes[name] = sorted((r for k in stack for r in by_host[k]),
                               key=lambda r: (-len(r.host + r.path), r.host, r.path, r.verdict != "block"))
    return sorted(changes.items())


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty without a ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url.cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(text, pattern, 2)


def judge_urls(pages: DataFrame, rules: list[Rule], *, url: str = "url", default: str = "allow",
               keep: list[str] | None = None) -> DataFrame:
    """Add host, path, rule (as host and path, or null) and verdict to every row.

    Of all rules that fit, the longest decides; of equal ones, blocking.
    Without a rule, and for null or odd URLs, the verdict is ``default``.
    Existing columns of these names are replaced.

    URLs are dealt evenly over the sweeps, whatever their hosts, and each sweep
    gets all stack changes, of which there are two a rule at most.
    """
    spark, new = pages.sparkSession, ("host", "path", "rule", "verdict")
    keep = [c for c in (pages.columns if keep is None else keep) if c not in new]
    host, path = url_parts(F.col(f"`{url}`"))
    sweeps = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), host.alias("host"), path.alias("path")) \
        .withColumn("sweep", F.pmod(F.monotonically_increasing_id(), F.lit(sweeps))) \
        .withColumn("name", F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(".")))
    changes = [(name, [(r.host + r.path, r.path, r.verdict) for r in stack]) for name, stack in stack_changes(rules)]
    stacks = spark.createDataFrame(changes, "name string, stack array<struct<rule:string,path:string,verdict:string>>") \
        .withColumn("sweep", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sweeps - 1).cast("long"))))
    order = Window.partitionBy("sweep").orderBy("name", F.col("stack").isNull())
    swept = rows.unionByName(stacks, allowMissingColumns=True) \
        .withColumn("active", F.last("stack", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))) \
        .where("stack is null")
    fits = F.get(F.filter("active", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    return swept.withColumn("fits", fits).select(
        "row.*", "host", "path", F.col("fits.rule").alias("rule"),
        F.coalesce("fits.verdict", F.lit(default)).alias("verdict"))
