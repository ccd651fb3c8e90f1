from collections import Counter

from pairgate.llm.frames import sample_per_class


def test_duplicates_do_not_reduce_class_sample_size(spark):
    texts_df = spark.range(2_030).selectExpr(
        "id div 1000 AS label", "STRING(id) AS text"
    )
    duplicates_df = spark.range(50_000).selectExpr(
        "id % 2 * 2 AS label", "STRING(id % 2 * 2000) AS text"
    )
    sample = sample_per_class(texts_df.union(duplicates_df), 200).collect()
    label_counts = Counter(row.label for row in sample)
    assert (
        150 < label_counts[0] < 250
        and 150 < label_counts[1] < 250
        and label_counts[2] == 30
    )
    assert sorted(sample) == sorted(sample_per_class(texts_df, 200).collect())
