import pytest
from pyspark.sql import functions as F

from tarmac.plans import modeling
from tests.oracle import assert_same


def test_temporal_split(spark, odd_dir):
    assert_same(modeling.temporal_split(spark, odd_dir), odd_dir, modeling.TEMPORAL_SPLIT_SQL)


def test_hash_sample(spark, odd_dir):
    assert_same(modeling.hash_sample(spark, odd_dir), odd_dir, modeling.HASH_SAMPLE_SQL)


def test_undersample_majority(spark, odd_dir):
    assert_same(modeling.undersample_majority(spark, odd_dir), odd_dir, modeling.UNDERSAMPLE_MAJORITY_SQL)


def test_oversample_minority(spark, odd_dir):
    assert_same(modeling.oversample_minority(spark, odd_dir), odd_dir, modeling.OVERSAMPLE_MINORITY_SQL)


def test_blocked_folds(spark, odd_dir):
    assert_same(modeling.blocked_folds(spark, odd_dir), odd_dir, modeling.BLOCKED_FOLDS_SQL)


def test_category_index(spark, odd_dir):
    assert_same(modeling.category_index(spark, odd_dir), odd_dir, modeling.CATEGORY_INDEX_SQL)


def test_one_hot_encoding(spark, odd_dir):
    df = modeling.one_hot_encoding(spark, odd_dir)
    assert_same(df, odd_dir, modeling.ONE_HOT_ENCODING_SQL)
    assert df.where("slot < 0 or slot >= size").count() == 0


def test_category_index_agrees_with_string_indexer(spark, small_dir):
    from tarmac.models.prep import fit_prep, model_input
    base = model_input(spark, small_dir)
    prep = fit_prep(base.where(F.col("split") == "train"))
    ours = {(r["feature"], r["value"]): r["index"] for r in modeling.category_index(spark, small_dir).collect()}
    indexer = prep.stages[0]
    for col, labels in zip(indexer.getInputCols(), indexer.labelsArray):
        assert [ours[(col, v)] for v in labels] == list(range(len(labels)))
        assert ours[(col, None)] == len(labels)


def test_standardize_features_brute_force(spark, small_dir):
    import statistics
    z = modeling.standardize_features(spark, small_dir)
    from tarmac.models.prep import model_table_from
    table = {r["flight_id"]: r for r in model_table_from(spark, small_dir).collect()}
    train = [r for r in table.values() if r["split"] == "train"]
    for feature in ["DISTANCE", "origin_HourlyDryBulbTemperature", "dest_HourlyVisibility"]:
        values = [r[feature] for r in train if r[feature] is not None]
        mean, sd = statistics.fmean(values), statistics.stdev(values)
        for r in z.where(F.col("feature") == feature).collect():
            x = table[r["flight_id"]][feature]
            assert (r["z"] is None) == (x is None)
            if x is not None:
                assert abs(r["z"] - (x - mean) / sd) < 1e-9


def _majority_accuracy(spark, data_dir):
    from tarmac.models.prep import model_input
    base = model_input(spark, data_dir)
    common = base.where("split = 'train'").groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    test = base.where("split = 'test'")
    return test, test.where(F.col("label") == common).count() / test.count()


def _accuracy(pred, test):
    joined = pred.join(test.select("flight_id", "label"), "flight_id")
    return joined.where(F.col("prediction") == F.col("label")).count() / joined.count(), joined


def _check_classifiers(spark, data_dir, jobs):
    test, base_acc = _majority_accuracy(spark, data_dir)
    n_test = test.count()
    for job in jobs:
        pred = job(spark, data_dir)
        acc, joined = _accuracy(pred, test)
        assert pred.count() == n_test
        assert acc >= base_acc - 0.005, (job.__name__, acc, base_acc)
        assert joined.where("p_delayed < 0 or p_delayed > 1").count() == 0


def test_logistic_classifier_beats_majority(spark):
    # On few training flights the unregularised fit overfits the airport slots.
    from tests.conftest import sf_dir
    _check_classifiers(spark, sf_dir("sf0.1"), [modeling.logistic_delay_classifier])


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_perceptron_beats_majority(spark, folder):
    from tests.conftest import sf_dir
    _check_classifiers(spark, sf_dir(folder), [modeling.mlp_delay_classifier])


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_regressors_beat_training_mean(spark, folder):
    from tarmac.models.prep import model_input
    from tests.conftest import sf_dir
    mid_dir = sf_dir(folder)
    base = model_input(spark, mid_dir)
    ok = (F.col("is_cancelled") == 0) & F.col("DEP_DELAY_NEW").isNotNull()
    mean = base.where((F.col("split") == "train") & ok).agg(F.avg("DEP_DELAY_NEW")).first()[0]
    test = base.where((F.col("split") == "test") & ok).select("flight_id", "DEP_DELAY_NEW")
    base_mae = test.agg(F.avg(F.abs(F.col("DEP_DELAY_NEW") - mean))).first()[0]
    for job in (modeling.linear_delay_regressor, modeling.tree_delay_regressor, modeling.forest_delay_regressor,
                modeling.gbt_delay_regressor):
        pred = job(spark, mid_dir).join(test, "flight_id")
        mae = pred.agg(F.avg(F.abs(F.col("prediction") - F.col("DEP_DELAY_NEW")))).first()[0]
        assert pred.count() == test.count()
        assert mae <= base_mae, (job.__name__, mae, base_mae)


def test_cascade_law(spark, small_dir):
    df = modeling.cascade_delay_prediction(spark, small_dir)
    bad = df.where("(minutes < 0) or ((minutes IS NULL) != (class_prediction = 2))")
    assert bad.count() == 0 and df.count() > 0


def test_feature_importance_sums_to_one(spark, small_dir):
    rows = modeling.feature_importance(spark, small_dir).collect()
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-9
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert len({r["feature"] for r in rows}) == len(rows)


def test_stacked_model_beats_mean(spark):
    from tarmac.models.prep import model_input
    from tests.conftest import sf_dir
    mid_dir = sf_dir("sf0.1")
    base = model_input(spark, mid_dir)
    ok = (F.col("is_cancelled") == 0) & F.col("DEP_DELAY_NEW").isNotNull()
    mean = base.where((F.col("split") == "train") & ok).agg(F.avg("DEP_DELAY_NEW")).first()[0]
    test = base.where((F.col("split") == "test") & ok).select("flight_id", "DEP_DELAY_NEW")
    base_mae = test.agg(F.avg(F.abs(F.col("DEP_DELAY_NEW") - mean))).first()[0]
    pred = modeling.stacked_delay_model(spark, mid_dir).join(test, "flight_id")
    assert pred.count() == test.count()
    assert pred.agg(F.avg(F.abs(F.col("prediction") - F.col("DEP_DELAY_NEW")))).first()[0] <= base_mae


def test_grid_search_shape(spark, small_dir):
    rows = modeling.model_grid_search(spark, small_dir).collect()
    assert len(rows) == 4 * 3 + 4 * 3 + 4
    for r in rows:
        if r["model"] == "linear":
            assert r["accuracy"] is None and r["mae"] >= 0 and r["rmse"] >= 0 and r["r2"] <= 1
        else:
            assert r["mae"] is None and 0 <= r["accuracy"] <= 1 and 0 <= r["weighted_f1"] <= 1


def test_blocked_cross_validation_shape(spark, small_dir):
    rows = {r["fold"]: r for r in modeling.blocked_cross_validation(spark, small_dir).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 5]
    assert all(0 <= r["accuracy"] <= 1 for r in rows.values())


def test_standardize_features_sql(spark, odd_dir):
    assert_same(modeling.standardize_features(spark, odd_dir), odd_dir, modeling.STANDARDIZE_FEATURES_SQL)


def test_linear_coefficients_explain_predictions(spark, small_dir):
    rows = {r["feature"]: r for r in modeling.linear_coefficients(spark, small_dir).collect()}
    intercept = rows.pop("(intercept)")
    assert intercept["rank"] is None and sorted(r["rank"] for r in rows.values()) == list(range(1, len(rows) + 1))
    from tarmac.models.prep import feature_names
    prep, data = modeling.prepared_table(spark, small_dir)
    weights = [rows[name]["coefficient"] for name in feature_names(prep)]
    inputs = {r["flight_id"]: r["features"].toArray() for r in data.where("split = 'test'").collect()}
    scored = modeling.linear_delay_regressor(spark, small_dir).collect()
    assert scored
    for r in scored:
        assert r["prediction"] == pytest.approx(intercept["coefficient"] + inputs[r["flight_id"]] @ weights, abs=1e-6)


def test_model_input_stage(spark, small_dir):
    from tarmac.models.prep import model_table_from
    stage = modeling.model_input_stage(spark, small_dir).cache()
    raw = {r["flight_id"]: r for r in model_table_from(spark, small_dir).collect()}
    rows = stage.collect()
    assert sorted(r["flight_id"] for r in rows) == sorted(k for k, r in raw.items() if r["dep_utc"] is not None)
    filled, column = 0, "origin_HourlyDryBulbTemperature"
    for r in rows:
        before = raw[r["flight_id"]][column]
        assert before is None or r[column] == before
        assert r[f"{column}_missing"] == (r[column] is None)
        filled += before is None and r[column] is not None
    assert filled > 0 and len({len(r["features"]) for r in rows}) == 1


def test_feature_assembly(spark, small_dir):
    rows = modeling.feature_assembly(spark, small_dir).collect()
    flights = spark.read.parquet(f"{small_dir}/flights.parquet").select("flight_id").distinct().count()
    assert len(rows) == len({r["flight_id"] for r in rows}) == flights
    assert len({len(r["features"]) for r in rows}) == 1


def test_cross_validation_of_other_models(spark, small_dir):
    from tarmac.models import estimators as est
    base = modeling.model_input(spark, small_dir)
    for make, minutes, mode, metric in ((est.linear_regression, True, "none", "mae"),
                                        (est.logistic_regression, False, "under", "accuracy")):
        results = modeling.cross_validate(base, make, minutes, mode, k=2)
        assert [r[0] for r in results] == [1, 2, 0]
        assert all(n > 0 and m[metric] >= 0 for _, n, m in results)


def test_alert_cutoffs_fall_and_choose_one(spark, small_dir):
    rows = modeling.delay_alert_cutoffs(spark, small_dir).collect()
    assert len(rows) == 38
    for split in ("validate", "test"):
        own = sorted((r for r in rows if r["split"] == split), key=lambda r: r["cutoff_pct"])
        for count in ("n_alerts", "n_hits"):
            assert [r[count] for r in own] == sorted((r[count] for r in own), reverse=True)
        assert sum(r["chosen"] for r in own) == 1
    assert len({r["cutoff_pct"] for r in rows if r["chosen"]}) == 1


def test_reduced_features_score_the_same_flights(spark, small_dir):
    rows = {(r["model"], r["feature_set"]): r for r in modeling.reduced_feature_comparison(spark, small_dir).collect()}
    assert len(rows) == 4
    for model, filled, empty in (("logistic", "accuracy", "mae"), ("linear", "mae", "auc")):
        full, reduced = rows[model, "full"], rows[model, "reduced"]
        assert (full["n_numeric"], reduced["n_numeric"]) == (46, 36) and full["n_scored"] == reduced["n_scored"] > 0
        assert full[filled] is not None and reduced[empty] is None


def test_training_rows_are_dealt_over_tasks_of_bounded_size(spark, small_dir, monkeypatch):
    from tarmac.models import prep
    monkeypatch.setattr(prep, "ROWS_PER_TASK", 20)
    _, (train, test) = modeling.prepared_splits(spark, small_dir, "train", "test")
    sizes = [r["count"] for r in train.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) > 20 * 8 and max(sizes) < 60
    assert [r[0] for r in train.union(test).select("split").distinct().orderBy("split").collect()] == ["test", "train"]


def _rows_with_slots(spark):
    """200 made-up flights with one number and a category of four values in one-hot slots."""
    from pyspark.ml.feature import OneHotEncoder, VectorAssembler
    rows = spark.range(200).selectExpr("id", "cast(id % 4 as double) as c", "cast(id % 7 as double) as x",
                                       "cast(case when id % 4 = 2 then 1 when id % 7 = 3 then 2 else 0 end as int) as label")
    encoder = OneHotEncoder(inputCol="c", outputCol="slots", dropLast=False).fit(rows)
    return VectorAssembler(inputCols=["x", "slots"], outputCol="features").transform(encoder.transform(rows))


def test_slot_trees_split_by_plain_index_and_agree_with_plain_trees(spark):
    from pyspark.ml.classification import DecisionTreeClassifier
    from tarmac.models import estimators as est
    rows = _rows_with_slots(spark)
    attrs = est.with_ordered_slots(rows, 32).schema["features"].metadata["ml_attr"]["attrs"]
    assert "binary" not in attrs and [a["num_vals"] for a in attrs["nominal"]] == [6] * 4
    ours = est.tree_classifier().fit(rows)
    plain = DecisionTreeClassifier(maxDepth=5, seed=est.SEED).fit(rows)
    predicted = [[r["prediction"] for r in m.transform(rows).orderBy("id").collect()] for m in (ours, plain)]
    assert predicted[0] == predicted[1] == [r["label"] for r in rows.orderBy("id").collect()]
    few = rows.where("id < 3")
    assert est.tree_classifier().fit(few).transform(few).count() == 3
