"""Test the intermediate data that the similarity join materialises and shuffles."""

from collections import Counter

from funnelhouse.operators.groups import SplitGroups
from funnelhouse.operators.similarity import find_similar_pairs
from funnelhouse.sources import storage
from tests.sample_tables import create_dataframe


def test_trigram_sets_are_not_materialised(spark, monkeypatch):
    original_write = storage.write_parquet
    written_dtypes = []
    monkeypatch.setattr(
        storage,
        "write_parquet",
        lambda df, path: written_dtypes.extend(df.dtypes) or original_write(df, path),
    )
    texts_df = create_dataframe(
        spark, id=[1, 2, 3], text=["ABCDEFGHIJKL", "ABCDEFGHIJK", "ZYXWVU"]
    )
    assert find_similar_pairs(texts_df, 0.8).collect() == [(1, 2, 0.9)]
    assert written_dtypes and not any(
        data_type.startswith("array") for _, data_type in written_dtypes
    )


def test_with_sizes_adds_row_counts_for_large_and_small_groups(strained_spark):
    buckets = [0] * 40 + [1, 1, 2] + [3] * 7
    df = create_dataframe(strained_spark, id=range(50), bucket=buckets)
    bucket_sizes = Counter(buckets)
    actual_df = (
        SplitGroups.fit(df, ["bucket"], ["id"])
        .with_sizes(df, "n", 2)
        .select("id", "bucket", "n")
    )
    assert sorted(actual_df.collect()) == [
        (n, bucket, bucket_sizes[bucket]) for n, bucket in enumerate(buckets)
    ]
