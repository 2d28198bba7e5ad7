from pyspark.sql import functions as F
from tarmac.plans import breakdowns, evaluation, ingest
from tests.oracle import assert_same


def test_flights_ingest(spark, odd_dir):
    df = ingest.flights_ingest(spark, odd_dir)
    assert_same(df, odd_dir, ingest.FLIGHTS_INGEST_SQL)
    assert df.count() == df.select("flight_id").distinct().count()


def test_stage_profile(spark, odd_dir):
    assert_same(ingest.stage_profile(spark, odd_dir), odd_dir, ingest.STAGE_PROFILE_SQL)


def test_null_profile(spark, odd_dir):
    assert_same(ingest.null_profile(spark, odd_dir), odd_dir, ingest.NULL_PROFILE_SQL)


def test_delay_rates_by_dimension(spark, odd_dir):
    assert_same(breakdowns.delay_rates_by_dimension(spark, odd_dir), odd_dir, breakdowns.DELAY_RATES_BY_DIMENSION_SQL)


def test_delay_percentiles(spark, odd_dir):
    assert_same(breakdowns.delay_percentiles(spark, odd_dir), odd_dir, breakdowns.DELAY_PERCENTILES_SQL)


def test_approx_delay_percentiles_within_rank_error(spark, mid_dir):
    approx = {(r["dimension"], r["value"]): r for r in breakdowns.approx_delay_percentiles(spark, mid_dir).collect()}
    exact = breakdowns.delay_percentiles(spark, mid_dir).collect()
    assert len(approx) == len(exact)
    values = (breakdowns._percentile_input(spark, mid_dir)
              .groupBy("dimension", "value").agg(F.collect_list("DEP_DELAY_NEW").alias("v")).collect())
    for row in values:
        a = approx[(row["dimension"], row["value"])]
        v = sorted(row["v"])
        n = len(v)
        assert a["n"] == n
        for p, q in ((0.5, a["p50"]), (0.75, a["p75"])):
            assert q in v
            below = sum(1 for x in v if x < q) / n
            at_or_below = sum(1 for x in v if x <= q) / n
            assert below <= p + 0.01 and at_or_below >= p - 0.01


def test_error_slices(spark, odd_dir):
    assert_same(breakdowns.error_slices(spark, odd_dir), odd_dir, breakdowns.ERROR_SLICES_SQL)


def test_confusion_matrix(spark, odd_dir):
    assert_same(evaluation.confusion_matrix(spark, odd_dir), odd_dir, evaluation.CONFUSION_MATRIX_SQL)


def test_classification_metrics(spark, odd_dir):
    assert_same(evaluation.classification_metrics(spark, odd_dir), odd_dir, evaluation.CLASSIFICATION_METRICS_SQL)


def test_regression_metrics(spark, odd_dir):
    assert_same(evaluation.regression_metrics(spark, odd_dir), odd_dir, evaluation.REGRESSION_METRICS_SQL)


def test_roc_auc(spark, small_dir):
    assert_same(evaluation.roc_auc(spark, small_dir), small_dir, evaluation.ROC_AUC_SQL)


def test_best_config_per_group(spark, odd_dir):
    assert_same(evaluation.best_config_per_group(spark, odd_dir), odd_dir, evaluation.BEST_CONFIG_PER_GROUP_SQL)


def test_prefix_counts_matches_running_sum(spark):
    from tarmac.operators.windows import prefix_counts
    df = spark.createDataFrame([(i * 3, i % 4) for i in range(500)], "v int, c int")
    got = {r["v"]: r["before_c"] for r in prefix_counts(df, "v", ["c"], partitions=7).collect()}
    running = 0
    for i in range(500):
        assert got[i * 3] == running
        running += i % 4


def test_delay_cause_minutes(spark, odd_dir, mid_dir):
    for data_dir in (odd_dir, mid_dir):
        assert_same(breakdowns.delay_cause_minutes(spark, data_dir), data_dir, breakdowns.DELAY_CAUSE_MINUTES_SQL)
