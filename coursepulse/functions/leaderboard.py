"""Build the named leaderboard JSON from ranked rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}
"""Keep ``"name":null`` for courses without a name instead of dropping the key."""


def leaderboard_json(rank: Column, name: Column, value: Column) -> Column:
    """Aggregate: a compact JSON array of ``{"name": ..., "value": ...}`` ordered by ``rank``.

    ``collect_list`` does not keep order, so the entries are collected with
    their rank, sorted inside the array and only then stripped to name and value.
    """
    entries = F.sort_array(F.collect_list(F.struct(rank.alias("r"), name.alias("name"), value.alias("value"))))
    items = F.transform(entries, lambda e: F.struct(e["name"].alias("name"), e["value"].alias("value")))
    return F.to_json(items, JSON_OPTIONS)
