"""Apply host and path allowlists and blocklists to pages without joining pages to the lists.

A URL's candidate keys are the rules that could match it: each host suffix combined with each path
prefix. One Bloom filter cascade, built over the keys of the whole corpus, identifies which keys
are rules. A second, built over the rules, identifies the block rules.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
)

from martwright.llm.arrays import find_run_offsets
from martwright.llm.bloom_cascade import BloomCascade
from martwright.llm.frames import ascii_lower, column, expand_struct
from martwright.workspace import run_concurrently

ALLOW, BLOCK = "allow", "block"
MAX_RULE_SHAPES = 10_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, url: str = "url", unlisted: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and the ``verdict`` to every row.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's; a null path matches any path. The longest rule
    takes precedence, with ties broken by the longer host. A rule listed with both verdicts blocks.
    Rules without a host are ignored. An unknown verdict or a path without a leading slash raises
    a ValueError.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    A null URL or one without ``://`` has an empty host and path. If no rule matches, ``rule`` is
    null and the verdict defaults to ``unlisted``. Existing columns with these names are replaced.
    """
    spark = pages.sparkSession
    parsed_pages = expand_struct(pages, _host_and_path(column(url)))
    rules = _with_rule_key(rules)
    keys = _keys(_collect_rule_shapes(rules))
    cascades = run_concurrently(
        spark,
        lambda: BloomCascade.build(
            rules, parsed_pages.select(explode(keys).alias("key"))
        ),
        lambda: BloomCascade.build(rules.where(col("verdict") == BLOCK), rules),
    )
    cascades_bc = spark.sparkContext.broadcast(cascades)
    match_rules_udf = arrow_udf(
        lambda key_lists: _match_rules(key_lists, *cascades_bc.value, unlisted),
        "rule string, verdict string",
    )
    return expand_struct(parsed_pages, match_rules_udf(keys))


def _host_and_path(url: Column) -> Column:
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    return struct(ascii_lower(host).alias("host"), path.alias("path"))


def _with_rule_key(rules: DataFrame) -> DataFrame:
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    normalized = rules.where("host != ''").select(
        host.alias("host"), path.alias("path"), "verdict"
    )
    return normalized.withColumn("key", concat("host", "path"))


def _collect_rule_shapes(rules: DataFrame) -> list[tuple[int, int]]:
    """Validate the rules and return their distinct (host label count, path length), descending.

    Only keys with these shapes can be rules, which limits the candidate keys of a very long URL.
    """
    splits_at_host = substring_index("key", "/", 1) == col("host")
    valid_condition = col("verdict").isin(ALLOW, BLOCK) & splits_at_host
    shapes_df = rules.select(
        size(split("host", r"\.")), F.length("path"), valid_condition
    )
    shapes = shapes_df.distinct().take(MAX_RULE_SHAPES + 1)
    if not all(is_valid for _, _, is_valid in shapes):
        raise ValueError(
            "a rule needs a bare host, a path from its slash on, and allow or block"
        )
    if len(shapes) > MAX_RULE_SHAPES:
        raise ValueError(f"the rules come in over {MAX_RULE_SHAPES} lengths")
    return sorted(((labels, length) for labels, length, _ in shapes), reverse=True)


def _keys(shapes: list[tuple[int, int]]) -> Column:
    shapes_sql = ", ".join(f"array({labels}, {length})" for labels, length in shapes)
    key_sql = "concat(substring_index(host, '.', -shape[0]), left(path, shape[1]))"
    return expr(
        f"transform(CAST(array({shapes_sql}) AS array<array<int>>), shape -> {key_sql})"
    )


def _match_rules(
    key_lists: pa.Array, rules: BloomCascade, block_rules: BloomCascade, unlisted: str
) -> pa.Array:
    is_rule = rules.contains(key_lists.flatten())
    matches = key_lists.flatten().filter(is_rule)
    url_indices = pc.list_parent_indices(key_lists).to_numpy()[is_rule]
    longest_first = np.lexsort((-pc.utf8_length(matches).to_numpy(), url_indices))
    best_indices = longest_first[find_run_offsets(url_indices)[:-1]]

    match_indices = np.full(len(key_lists), -1)
    match_indices[url_indices[best_indices]] = best_indices
    match_indices = pa.array(match_indices, mask=match_indices < 0)
    verdicts = pc.if_else(block_rules.contains(matches), BLOCK, ALLOW).take(
        match_indices
    )
    result = {
        "rule": matches.take(match_indices),
        "verdict": verdicts.fill_null(unlisted),
    }
    return pa.record_batch(result).to_struct_array()
