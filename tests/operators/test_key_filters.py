import pytest
from pyspark.sql.functions import col

from skerry.operators import key_filters
from skerry.operators.key_filters import might_contain_key
from tests.support import rows, table


def test_small_key_set_matches_across_integer_types_and_null_keys(spark):
    keys_df = table(spark, "id BIGINT, `the name` STRING", [(1, "a"), (2, None)])
    probe_df = table(
        spark, "`the name` STRING, id INT", [("a", 1), ("b", 1), (None, 2), ("a", None)]
    )
    assert rows(probe_df.filter(might_contain_key(keys_df))) == [(None, 2), ("a", 1)]
    assert rows(probe_df.filter(~might_contain_key(keys_df))) == [("a", None), ("b", 1)]
    assert probe_df.filter(might_contain_key(keys_df.limit(0))).isEmpty()


@pytest.mark.parametrize(("max_words", "most_others"), [(2**22, 0.01), (2**10, 0.5)])
def test_large_key_set_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_words, most_others
):
    monkeypatch.setattr(key_filters, "MAX_WORDS", max_words)
    ids_df = spark.range(200_000)
    is_member = col("id") % 10 == 0
    match_counts = dict(
        ids_df.filter(might_contain_key(ids_df.filter(is_member)))
        .groupBy(is_member)
        .count()
        .collect()
    )
    assert match_counts[True] == 20_000 and match_counts[False] < most_others * 180_000
