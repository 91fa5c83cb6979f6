import pytest

from flowtide.operators import features


def test_reindex_ties_sort_as_text(spark):
    train = spark.createDataFrame([(v,) for v in [2.0, 10.0, 1.0, 3.0, 3.0]], "Ataque double")
    model = features.class_reindexer().fit(train)
    assert model.labels == ["3.0", "1.0", "10.0", "2.0"]
    unseen = spark.createDataFrame([(7.0,)], "Ataque double")
    assert model.transform(unseen).first().Ataque_idx == 4.0


def test_feature_list_with_the_target_is_rejected():
    with pytest.raises(ValueError):
        features.check_features(["Protocol", "Ataque"])


def test_keyed_split_is_repeatable_and_partition_independent(spark):
    df = spark.range(3000).selectExpr("concat('k', id) AS object_key", "id AS line_no")
    a = features.split_dataset(df).collect()
    b = features.split_dataset(df.repartition(11)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    sizes = {r.split: r.rows for r in features.split_sizes(features.split_dataset(df)).collect()}
    assert sum(sizes.values()) == 3000
    assert 1600 < sizes["train"] < 2000


def test_label_dictionary_orders_by_count_then_text(spark):
    df = spark.createDataFrame([(x,) for x in ["b", "a", "c", "c", "BENIGN", "Benign"]], "Label string")
    d = [(r.Label, r.Ataque) for r in features.label_dictionary(df).orderBy("Ataque").collect()]
    assert d == [("c", 0.0), ("BENIGN", 1.0), ("Benign", 2.0), ("a", 3.0), ("b", 4.0)]
