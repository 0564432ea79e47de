"""Allow and block rules for URLs, looked up by hashed host and path expressions.

A rule names a host and the start of a path. Each URL is expanded into the host
suffixes and path prefixes that a rule could name. These meet the rules in an
equi-join on the first digits of their digests; the full digests then confirm
the match and the longest rule wins.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.operators.projections import bounded_broadcast
from salesmetrics.session import checkpoint_root

# Host, then path, after the first "://".
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
SHORT_DIGITS = 8
BLOCK, ALLOW = "block", "allow"


def split_url(url) -> tuple:
    """(host, path) columns; both are empty for null or a text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, URL_PARTS, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, URL_PARTS, 2)


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """One row per page: id, host, path, the winning rule (or null) and the verdict.

    ``rules`` has columns host, path and action (``block`` or ``allow``). A rule
    fits its host and all subdomains if the URL's path starts with the rule's.
    The longest rule wins; at equal length the one with the longer host, and of
    two actions for one rule ``block``. Without a rule the verdict is ``default``.
    Null URLs and empty tables are no error.
    """
    checkpoint_root(pages.sparkSession)
    known = (
        rules.select("host", "path", "action", F.concat("host", "path").alias("rule"))
        .where("rule is not null and host <> ''")
        .withColumn("labels", F.size(F.split("host", r"\.")))
        .withColumn("chars", F.length("path"))
        .withColumn("digest", F.sha2("rule", 256))
        .withColumn("short", F.substring("digest", 1, SHORT_DIGITS))
    )
    # Host depths and path lengths that rules have: a few numbers, however many rules there are.
    shapes = [tuple(r) for r in known.select("labels", "chars").distinct().collect()]
    host, path = split_url(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    # one array in the plan, whatever the number of shapes
    asked = F.from_json(F.lit(json.dumps(shapes)), "array<array<int>>")
    fits = lambda shape: (F.size(F.split("host", r"\.")) >= shape[0]) & (F.length("path") >= shape[1])
    suffix = lambda shape: F.call_function("substring_index", F.col("host"), F.lit("."), -shape[0])
    expression = lambda shape: F.concat(suffix(shape), F.substring(F.col("path"), F.lit(1), shape[1]))
    expanded = (
        parts.where("host <> ''")
        .select("host", "path", F.explode(F.transform(F.filter(asked, fits), expression)).alias("expression"))
        .withColumn("full", F.sha2("expression", 256))
        .withColumn("short", F.substring("full", 1, SHORT_DIGITS))
    )
    rank = F.struct(
        F.length("rule").alias("length"),
        F.length("rule_host").alias("host_length"),
        (F.col("action") == BLOCK).alias("blocks"),
        "rule",
        "action",
    )
    best = (
        expanded.join(
            bounded_broadcast(known.select("short", "digest", "rule", F.col("host").alias("rule_host"), "action")), "short"
        )
        .where(F.col("full") == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max(rank).alias("best"))
        .select("host", "path", "best.rule", "best.action")
        .checkpoint()  # so that adaptive execution can split a URL that very many pages share
    )
    # pages without a host fit no rule and need not meet in one task
    judged = parts.where("host <> ''").join(best, ["host", "path"], "left")
    return judged.unionByName(parts.where("host = ''"), allowMissingColumns=True).select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("action", F.lit(default)).alias("verdict")
    )
