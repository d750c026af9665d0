from txnrisk.plans.ingest import load_or_build_features
from txnrisk.sources import fs


def test_reuse_only_a_complete_matching_copy(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    first = load_or_build_features(spark, small_dir, store=store)
    copies = [n for n in fs.list_names(spark, store) if n.startswith("features-")]
    assert len(copies) == 1
    again = load_or_build_features(spark, small_dir, store=store)
    assert again.count() == first.count()
    assert [n for n in fs.list_names(spark, store) if n.startswith("features-")] == copies
    other = load_or_build_features(spark, small_dir, store=store, windows=(1, 6))
    assert "orig_txn_count_last_24" not in other.columns
    assert len([n for n in fs.list_names(spark, store) if n.startswith("features-")]) == 2
    assert "day" in first.columns


def test_a_value_that_moves_to_the_next_column_changes_the_fingerprint(spark):
    from txnrisk.sources.feature_store import input_fingerprint

    a, b = (spark.createDataFrame([row], "x double, y double") for row in ((None, 5.0), (5.0, None)))
    assert input_fingerprint(a, {}) != input_fingerprint(b, {})
