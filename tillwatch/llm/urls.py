"""Match URLs against any number of nested allow and block rules with a sort-merge range join.

When a host is reversed, as in `net.example.www.`, it is a prefix of all its subdomains. Each prefix
covers an interval of the sorted keys, and these intervals nest. Rules and keys are therefore sorted
together, and a single sweep with a stack of open intervals finds the rules for each key. The first
sweep matches hosts, and the second matches paths under each host that has rules. Only built-in
Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import join_decisions, lower_ascii, pack_rows, unpack_rows
from tillwatch.llm.ordering import forward_fill
from tillwatch.operators.ordered import SLICE_COLUMN, partition_by_range, running_totals
from tillwatch.operators.skew import join_lookup
from tillwatch.sources.scratch import materialize, materialize_with_metrics

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
VERDICTS = ("allow", "block")
# This byte never occurs in UTF-8, so it sorts after every continuation of a prefix.
PREFIX_END_SENTINEL = b"\xff"


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the best matching `rule` and its `verdict`.

    Existing columns with these names are replaced. A rule has a `host`, a `path` and a `verdict`.
    It matches that host and its subdomains, ignoring ASCII case, when its path is a prefix of the
    URL's path. The longest rule takes precedence, with ties going to the longer host and then to
    'block'. Unmatched URLs get a null `rule` and the `default` verdict.

    A null URL or one without `://` has an empty host and path. Ports and usernames are treated as
    part of the host. Rules with no host or an unknown verdict are ignored, and a null path matches
    all paths. Rules are deduplicated, while duplicate input rows produce duplicate results.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    url = F.coalesce("url", F.lit(""))
    parsed_df = pack_rows(
        pages_df,
        lower_ascii(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    best_rules_df = _best_matching_rules(
        materialize(parsed_df.select("host", "path").distinct()), rules_df
    )
    joined_df = join_decisions(parsed_df, best_rules_df, ["host", "path"], "left")
    output_cols = {name: F.col(name) for name in ("host", "path", "rule")}
    return unpack_rows(
        joined_df, **output_cols, verdict=F.coalesce("verdict", F.lit(default))
    )


def with_matching_prefixes(keys_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Add `stack`: the `value` of every `prefix` that a row's `key` starts with, shortest first.

    Prefixes must be distinct and inputs non-null. Rows with no matching prefix are dropped.
    """
    stacks_df = _build_prefix_stacks(prefixes_df).withColumn("is_point", F.lit(False))
    points_df = keys_df.withColumns(
        {"key": F.col("key").cast("binary"), "is_point": F.lit(True)}
    )
    merged_df = partition_by_range(
        points_df.unionByName(stacks_df, allowMissingColumns=True), "key", "is_point"
    )
    filled_df = forward_fill(merged_df, ["key", "is_point"], ["stack"])
    matched_df = filled_df.filter(F.col("is_point") & (F.array_size("stack") > 0))
    return matched_df.drop("key", "is_point")


def _build_prefix_stacks(prefixes_df: DataFrame) -> DataFrame:
    """Return each interval boundary `key` with the `stack` in effect from that key onward.

    The stack height is the running total of pushes and pops, and the entry at each height is the
    value most recently pushed there.
    """
    start = F.col("prefix").cast("binary")
    push = F.struct(start.alias("key"), F.lit(1).alias("step"))
    pop = F.struct(
        F.concat(start, F.lit(PREFIX_END_SENTINEL)).alias("key"),
        F.lit(-1).alias("step"),
    )
    events_df = partition_by_range(
        prefixes_df.select("value", F.inline(F.array(push, pop))), "key"
    )
    totals_df = running_totals(
        events_df.withColumn("part", F.col(SLICE_COLUMN)), [], "key", before=["step"]
    )
    height = (F.col("step_before") + F.col("step")).cast("int").alias("height")
    heights_df, metrics = materialize_with_metrics(
        totals_df.select(
            "key", "step", "value", height, F.col("part").alias(SLICE_COLUMN)
        ),
        F.max("height").alias("tallest"),
    )
    level_cols = {
        f"level_{level}": F.when(
            (F.col("step") == 1) & (F.col("height") == level), F.col("value")
        )
        for level in range(1, (metrics["tallest"] or 1) + 1)
    }
    levels_df = forward_fill(
        heights_df.withColumns(level_cols), ["key"], list(level_cols)
    )
    return materialize(
        levels_df.select(
            "key", F.slice(F.array(*level_cols), 1, "height").alias("stack")
        )
    )


def _best_matching_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the best `rule` and its `verdict` for each distinct `host` and `path` with a match."""
    path = F.coalesce("path", F.lit("")).alias("path")
    valid_df = rules_df.filter((F.col("host") != "") & F.col("verdict").isin(*VERDICTS))
    deduped_df = materialize(
        valid_df.groupBy(lower_ascii(F.col("host")).alias("host"), path)
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("domain", _reversed_host())
    )
    domains_df = deduped_df.select(
        F.col("domain").alias("prefix"), F.col("domain").alias("value")
    )
    hosts_df = urls_df.select("host").distinct().withColumn("key", _reversed_host())
    host_matches_df = with_matching_prefixes(hosts_df, domains_df.distinct())
    candidates_df = join_lookup(
        urls_df,
        host_matches_df.select("host", F.explode("stack").alias("domain")),
        ["host"],
    )

    # "#" never occurs in a host or path, so it is a safe delimiter.
    key = F.concat("domain", F.lit("#"), "path")
    rule_name = F.concat("host", "path").alias("rule")
    lengths = F.length(rule_name).alias("size"), F.length("host").alias("reach")
    ranked_rule = F.struct(*lengths, rule_name, "verdict")
    path_prefixes_df = deduped_df.select(
        key.alias("prefix"), ranked_rule.alias("value")
    )
    matches_df = with_matching_prefixes(
        candidates_df.withColumn("key", key), path_prefixes_df
    )
    best_df = matches_df.groupBy("host", "path").agg(
        F.max(F.element_at("stack", -1)).alias("best")
    )
    return best_df.select("host", "path", "best.rule", "best.verdict")


def _reversed_host() -> Column:
    return F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))
