"""Station and channel code patterns.

A pattern is a comma-separated list of items.  White space is removed and
letters are upper-cased; ``*`` matches any run of characters and ``?``
exactly one.  An item matches a whole code.  An empty pattern, or ``*``,
matches every code.

Two forms exist.  A pattern given as a Python string becomes a predicate
Catalyst can push into the Parquet scan (``isin`` for literal codes,
``startswith`` for prefixes).  Patterns stored in a table column (one per
request) are resolved with equi-joins on the literal prefix of each item,
so no request is ever compared with every code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pattern_items(pattern: str | None) -> list[str]:
    """Normalised items of a pattern; ``['*']`` means every code."""
    if pattern is None:
        return ["*"]
    items = [re.sub(r"\s+", "", p).upper() for p in str(pattern).split(",")]
    items = [p for p in items if p]
    if not items or "*" in items:
        return ["*"]
    return items


def item_regex(item: str) -> str:
    return "^" + "".join(".*" if c == "*" else "." if c == "?" else re.escape(c)
                         for c in item) + "$"


def code_matches(col: Column | str, pattern: str | None) -> Column:
    """Predicate: the code column matches the pattern."""
    c = F.col(col) if isinstance(col, str) else col
    items = pattern_items(pattern)
    if items == ["*"]:
        return F.lit(True)
    def plain(text: str) -> bool:
        return "*" not in text and "?" not in text

    literal = [i for i in items if plain(i)]
    prefix_items = [i for i in items if i.endswith("*") and plain(i[:-1])]
    prefixes = [i[:-1] for i in prefix_items]
    others = [i for i in items if i not in literal and i not in prefix_items]
    preds = []
    if literal:
        preds.append(c.isin(literal))
    preds.extend(c.startswith(p) for p in prefixes)
    if others:
        preds.append(c.rlike("|".join(item_regex(i) for i in others)))
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out & c.isNotNull()


def _items_of(col: Column) -> Column:
    """Array of normalised items of a pattern column (``['*']`` for all)."""
    cleaned = F.upper(F.regexp_replace(F.coalesce(col, F.lit("")), r"\s+", ""))
    parts = F.filter(F.split(cleaned, ","), lambda x: x != F.lit(""))
    return F.when((F.size(parts) == 0) | F.array_contains(parts, "*"),
                  F.array(F.lit("*"))).otherwise(parts)


def _regex_of(item: Column) -> Column:
    escaped = F.regexp_replace(item, r"([.\\+^$(){}\[\]|])", r"\\$1")
    return F.concat(F.lit("^"), F.regexp_replace(F.regexp_replace(escaped, r"\*", ".*"),
                                                 r"\?", "."), F.lit("$"))


def resolve_patterns(patterns: DataFrame, id_cols: list[str], pattern_col: str,
                     codes: DataFrame, code_col: str) -> DataFrame:
    """Pairs (ids..., code) for every pattern row and distinct code it matches.

    ``codes`` holds distinct codes.  Each code is expanded into all its
    prefixes and each pattern item joins on its literal prefix (the text
    before the first wildcard), so the join is an equi-join; the full regex
    then filters the candidates.
    """
    items = (patterns.select(*id_cols, F.explode(_items_of(F.col(pattern_col))).alias("_item"))
             .withColumn("_prefix", F.regexp_extract("_item", r"^([^*?]*)", 1))
             .withColumn("_re", _regex_of(F.col("_item"))))
    prefixed = (codes.select(F.col(code_col).alias("_code")).where(F.col("_code").isNotNull())
                .distinct()
                .withColumn("_n", F.explode(F.sequence(F.lit(0), F.length("_code"))))
                .select("_code", F.expr("substring(_code, 1, _n)").alias("_prefix")))
    exact_len = F.length("_prefix") == F.length("_item")
    joined = items.join(prefixed, "_prefix")
    matched = joined.where(F.when(exact_len, F.col("_code") == F.col("_item"))
                           .otherwise(F.regexp_like(F.col("_code"), F.col("_re"))))
    return matched.select(*id_cols, F.col("_code").alias(code_col)).distinct()


def duck_items(column: str) -> str:
    """DuckDB expression: normalised pattern items of ``column`` (``['*']`` for all)."""
    parts = (f"list_filter(string_split(upper(regexp_replace(coalesce({column}, ''), "
             f"'\\s+', '', 'g')), ','), lambda x: x <> '')")
    return f"(CASE WHEN len({parts}) = 0 OR list_contains({parts}, '*') THEN ['*'] ELSE {parts} END)"


def duck_matches(code: str, items: str) -> str:
    """DuckDB predicate: ``code`` matches one of the pattern ``items``."""
    return (f"(len(list_filter({items}, lambda x: {code} LIKE "
            f"replace(replace(x, '*', '%'), '?', '_'))) > 0)")


# DuckDB statement of select_codes, used as a test oracle (a brute-force comparison of every
# request with every stream key).
SELECT_CODES_SQL = f"""
WITH keys AS (SELECT DISTINCT network, station, location, channel FROM waveform_segments),
q AS (SELECT request_id, {duck_items('station')} AS sp, {duck_items('channel')} AS cp
      FROM fetch_requests)
SELECT q.request_id, k.network, k.station, k.location, k.channel
FROM q, keys k
WHERE {duck_matches('k.station', 'q.sp')} AND {duck_matches('k.channel', 'q.cp')}
"""
