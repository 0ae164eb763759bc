from collections import Counter

import pytest
from pyspark.sql import DataFrame

from stationcast.operators import lookup
from stationcast.operators.lookup import Lookup, join_size_aware
from tests.builders import table
from tests.support import get_executed_plan


@pytest.fixture
def sides(spark, monkeypatch):
    monkeypatch.setattr(lookup, "HOT_ROWS", 10)
    keys = ["hot"] * 45 + ["cold"] * 10 + [None] * 20 + ["unlisted"] * 11
    lookup_df = table(
        spark, [("hot", 1), ("cold", 2), ("unused", 3)], "key string, value int"
    )
    return table(spark, list(enumerate(keys)), "number int, key string"), lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffle_join_matches_broadcast_join(sides, how):
    fact_df, lookup_df = sides
    broadcast_df, shuffle_df = (
        Lookup(lookup_df, is_small).join(fact_df, ["key"], ["number"], how)
        for is_small in (True, False)
    )
    assert shuffle_df.columns == broadcast_df.columns
    assert Counter(shuffle_df.collect()) == Counter(broadcast_df.collect())


def test_replicates_lookup_rows_only_for_hot_keys(sides, monkeypatch):
    (fact_df, lookup_df), hinted_dfs = sides, []
    original_hint = type(lookup_df).hint

    def spy_hint(df: DataFrame, name: str) -> DataFrame:
        hinted_dfs.append(df)
        return original_hint(df, name)

    monkeypatch.setattr(type(lookup_df), "hint", spy_hint)
    Lookup(lookup_df, is_small=False).join(fact_df, ["key"], ["number"])
    assert Counter(row.key for row in hinted_dfs[0].collect()) == {
        "hot": 5,
        "cold": 1,
        "unused": 1,
    }


def test_hot_key_matches_across_integer_widths(spark, sides):
    fact_df = spark.range(50).selectExpr("id", "7L AS key")
    lookup_df = table(spark, [(7, 1)], "key int, value int")
    assert (
        Lookup(lookup_df, is_small=False)
        .join(fact_df, ["key"], ["id"], "inner")
        .count()
        == 50
    )


def test_size_aware_join_broadcasts_only_within_threshold(sides, monkeypatch):
    broadcast_df = join_size_aware(*sides, ["key"], "left")
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 50)
    shuffle_df = join_size_aware(*sides, ["key"], "left")
    assert Counter(shuffle_df.collect()) == Counter(broadcast_df.collect())
    assert "Broadcast" in get_executed_plan(
        broadcast_df
    ) and "Broadcast" not in get_executed_plan(shuffle_df)
