"""Allows or blocks URLs using host suffix and path prefix rules.

Each URL is expanded into candidate expressions, each combining a host suffix with a path prefix.
Candidates are equi-joined to the rules on the first four bytes of their SHA-256 hash, matches are
verified against the full digest, and the longest matching rule wins. The cost scales with the
number of URLs plus the number of rules, not their product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import stored
from tillhouse.operators.joins import broadcast_if_small

VERDICTS = ("allow", "block")
HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the `host`, `path`, best matching `rule` and `verdict` for each `url`.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains if its path
    is a prefix of the URL's path; a null path matches all paths. The longest rule wins, with ties
    broken by longer host, then by "block". Rules with no host or an unknown verdict are ignored.

    The host follows the first `://`, is ASCII-lowercased and includes any port. A URL that is null
    or has no `://` has an empty host and path. If no rule matches, `rule` is null and the verdict
    is `default`. Returns one row per input row; other columns pass through unless overwritten.
    """
    rule_host = _ascii_lower(F.col("host"))
    rule_path = F.coalesce("path", F.lit(""))
    rules = rules.filter(
        F.col("verdict").isin(*VERDICTS) & (F.col("host") != "")
    ).select(rule_host.alias("host"), rule_path.alias("path"), "verdict")
    rules = stored(
        _with_hash_prefix(rules.distinct(), F.col("host"), F.col("path"), prefix_bytes),
        "rules",
    )
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule), F.length("host"), "verdict", rule.alias("rule")
    )
    ranked_rules = rules.select(
        "prefix", F.col("digest").alias("wanted"), precedence.alias("precedence")
    )

    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, HOST_PATH_PATTERN, group) for group in (1, 2))
    parsed = pages.drop("rule", "verdict").withColumns(
        {"host": _ascii_lower(host), "path": path}
    )
    best_matches = (
        _url_expressions(parsed.select("host", "path").distinct(), rules, prefix_bytes)
        .join(broadcast_if_small(ranked_rules), "prefix")
        .groupBy("host", "path")
        .agg(
            F.max(
                F.when(F.col("digest") == F.col("wanted"), F.col("precedence"))
            ).alias("best")
        )
        .select("host", "path", "best.rule", "best.verdict")
        .alias("ruled")
    )
    joined = parsed.alias("page").join(
        best_matches, _url_join_condition("page", "ruled"), "left"
    )
    verdict = F.coalesce("ruled.verdict", F.lit(default)).alias("verdict")
    return joined.select("page.*", "ruled.rule", verdict)


def _url_expressions(urls: DataFrame, rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Explode each URL into hashed (host suffix, path prefix) candidates.

    Only host label counts and path lengths that occur in `rules` are generated, so the longest
    rule bounds the fan-out.
    """
    is_dir = F.col("path").endswith("/")
    host_depths, dir_lengths, other_lengths = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.when(is_dir, F.length("path"))),
        F.collect_set(F.when(~is_dir, F.length("path"))),
    ).first()
    host_depths, dir_lengths, other_lengths = (
        F.lit(x).cast("array<int>") for x in (host_depths, dir_lengths, other_lengths)
    )

    def path_prefix(length: Column) -> Column:
        return F.left(F.col("path"), length)

    def host_suffix(n_labels: Column) -> Column:
        return F.call_function("substring_index", F.col("host"), F.lit("."), -n_labels)

    dir_prefixes = F.filter(
        F.transform(dir_lengths, path_prefix), lambda prefix: prefix.endswith("/")
    )
    path_prefixes = F.array_union(dir_prefixes, F.transform(other_lengths, path_prefix))
    expanded = urls.withColumn("start", F.explode(path_prefixes)).withColumn(
        "suffix", F.explode(F.array_distinct(F.transform(host_depths, host_suffix)))
    )
    return _with_hash_prefix(expanded, F.col("suffix"), F.col("start"), prefix_bytes)


def _with_hash_prefix(
    df: DataFrame, host: Column, path: Column, prefix_bytes: int
) -> DataFrame:
    # "?" is a safe delimiter because it never appears in a URL's host or path.
    digest = F.sha2(F.concat(host, F.lit("?"), path), 256)
    prefix = F.conv(F.substring("digest", 1, 2 * prefix_bytes), 16, 10).cast("long")
    return df.withColumn("digest", digest).withColumn("prefix", prefix)


def _url_join_condition(left_alias: str, right_alias: str) -> Column:
    """Match on a concatenated join key, reshuffling both sides so that skewed URLs can be split."""
    left, right = (
        F.concat(f"{alias}.host", f"{alias}.path")
        for alias in (left_alias, right_alias)
    )
    return left == right


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
