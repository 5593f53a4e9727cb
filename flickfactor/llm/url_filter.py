"""Allow or block pages by URL, using host and path rules and a site blocklist.

Each URL is expanded into its candidate lookup keys, and a Bloom filter cascade selects the keys that match an entry.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    left,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from flickfactor.llm.bloom_cascade import filter_listed_keys
from flickfactor.llm.texts import unused_column_name, expand_struct

ALLOW, BLOCK = "allow", "block"

_SITE = "site"
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, blocked_sites: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns derived from each row's ``url``.

    ``rules`` has rows of (verdict, host, path). A rule matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest rule takes precedence, and ties resolve to block. If no rule matches, ``rule`` is null,
    and the page is blocked only if its host equals, or is a subdomain of, a ``host`` in ``blocked_sites``.

    The host follows the first ``://``, is ASCII-lowercased, and includes any port or user name. A null URL, or one
    without ``://``, has an empty host and path and is allowed. Entries with a missing host or an unknown verdict are
    ignored, and a null path is treated as empty.
    """
    entries = (
        rules.filter(col("verdict").isin(ALLOW, BLOCK))
        .select("verdict", "host", coalesce("path", lit("")))
        .union(blocked_sites.select(lit(_SITE), "host", lit("")))
        .toDF("kind", "host", "path")
        .withColumn("host", _ascii_lower(col("host")))
        .filter(col("host") != "")
    )
    host, path = (
        coalesce(regexp_extract("url", _HOST_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    pages = pages.withColumns({"host": _ascii_lower(host), "path": path})
    keys_col = unused_column_name(pages)
    entry_keys = entries.select(
        _key(col("kind"), col("host"), col("path")).alias("key")
    )
    matched = filter_listed_keys(
        pages.withColumn(keys_col, _candidate_lookup_keys(entries)),
        keys_col,
        entry_keys,
    )
    return expand_struct(matched, _resolve_verdict(col(keys_col))).drop(keys_col)


def _candidate_lookup_keys(entries: DataFrame) -> Column:
    """Build keys from a page's host suffixes and path prefixes, limited to the lengths that occur in ``entries``."""
    shapes = (
        entries.groupBy("kind", size(split("host", r"\.")))
        .agg(collect_set(F.length("path")))
        .collect()
    )

    def build_keys(kind: str, n_labels: int, path_lengths: list[int]) -> Column:
        host_suffix = substring_index("host", ".", -n_labels)
        lengths = F.filter(
            lit(sorted(path_lengths)), lambda length: length <= F.length("path")
        )
        return transform(
            lengths, lambda length: _key(lit(kind), host_suffix, left("path", length))
        )

    return concat(
        array().cast("array<string>"), *(build_keys(*shape) for shape in sorted(shapes))
    )


def _resolve_verdict(matches: Column) -> Column:
    rules = F.filter(matches, lambda key: ~key.startswith(_SITE))
    # "allow" and "block" have the same length and "block" sorts last, so ties resolve to block.
    best_rule = array_max(
        transform(rules, lambda key: struct(F.length(key), key.alias("key")))
    )["key"]
    default_verdict = when(size(matches) > 0, BLOCK).otherwise(ALLOW)
    return struct(
        substr(best_rule, lit(len(BLOCK) + 2)).alias("rule"),
        coalesce(substring_index(best_rule, " ", 1), default_verdict).alias("verdict"),
    )


def _key(kind: Column, host: Column, path: Column) -> Column:
    return concat(kind, lit(" "), host, path)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
