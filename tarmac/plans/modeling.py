"""Model preparation, training, search and evaluation jobs on time-aware splits.

Flights up to 2019 (by UTC departure year) train, 2020 validates and 2021
tests. The modelling table is written once as a stage, preparation is
fitted on training rows only, and the prepared training rows are cached
because every estimator iterates over them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.models import estimators as est
from tarmac.models.estimators import LABEL, TARGET
from tarmac.models.metrics import classification_summary, regression_metrics, roc_auc
from tarmac.models.prep import (category_index_table, feature_names, fit_prep, model_input,
                                numeric_stats, one_hot_table, slot_names, split_of, spread, stage_table, training_tasks)
from tarmac.operators import sampling
from tarmac.plans.common import tables, with_outcomes
from tarmac.plans.enrichment import DEPARTURE_TIMES_SQL, departure_frame
from tarmac.presets import (CATEGORICAL_FEATURES, HISTORY_FEATURES, NUMERIC_FEATURES, SAMPLE_SEED, STAGE_CATEGORIES,
                            STAGE_MARKS, STAGE_NUMERIC_FEATURES, TEST_YEAR, TRAIN_LAST_YEAR, VALIDATE_YEAR)
from tarmac.sources.stages import checkpoint_stage

# ---------------------------------------------------------------- splits and samples


def split_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flights with UTC departure, outcomes, categorical inputs and their split."""
    flights, airports, zones = tables(spark, data_dir, "flights", "airports", "zones")
    f = departure_frame(flights, airports, zones, carry=[*CATEGORICAL_FEATURES, "DEP_DELAY", "CANCELLED"])
    return with_outcomes(f).withColumn("split", split_of())


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_flights(spark, data_dir).where(F.col("split") == "train")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight's split by UTC departure year: train (up to 2019), validate (2020), test (2021)."""
    f = split_flights(spark, data_dir)
    return f.where(F.col("split").isNotNull()).select("flight_id", "split")


def hash_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """A repeatable 10% Bernoulli sample of distinct flights from the hash of seed and flight key."""
    (flights,) = tables(spark, data_dir, "flights")
    return sampling.hash_sample(flights.select("flight_id").distinct(), fraction, "flight_id", SAMPLE_SEED)


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training flights rebalanced by sampling every class larger than the delayed class down to it."""
    return sampling.undersample(_training(spark, data_dir), "label", "flight_id", SAMPLE_SEED, 1) \
        .select("flight_id", "label")


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training flights rebalanced by repeating every class smaller than the on-time class up to it."""
    return sampling.oversample(_training(spark, data_dir), "label", "flight_id", SAMPLE_SEED, 0) \
        .select("flight_id", "label", "copy_no")


def blocked_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Training flights cut into k consecutive time blocks, each with its latest 30% for validation."""
    return sampling.blocked_folds(_training(spark, data_dir), "dep_utc", k).select("flight_id", "fold", "role")


# ---------------------------------------------------------------- preparation views

def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category indexes fitted on training flights: most frequent first, plus the NULL/unseen index."""
    return category_index_table(_training(spark, data_dir))


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight's one-hot slot per categorical feature, from the training index."""
    f = split_flights(spark, data_dir)
    index = category_index_table(f.where(F.col("split") == "train"))
    return one_hot_table(f, index)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric inputs centred and scaled with training-flight statistics, one row per (flight, feature)."""
    table = model_input(spark, data_dir)
    stats = numeric_stats(table.where(F.col("split") == "train"), NUMERIC_FEATURES)
    entries = []
    for c in NUMERIC_FEATURES:
        mean, sd = stats[c]
        x = F.col(c).cast("double")
        scaled = (x - F.lit(mean)) / F.lit(sd) if mean is not None and sd else F.lit(0.0)
        z = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(scaled)
        entries.append(F.struct(F.lit(c).alias("feature"), F.lit(mean).cast("double").alias("mean"),
                                F.lit(sd).cast("double").alias("stddev"), z.alias("z")))
    return table.select("flight_id", F.inline(F.array(*entries)))


PREPARED_COLUMNS = ["flight_id", "split", "dep_utc", "label", "is_cancelled", "DEP_DELAY_NEW", "features"]


def prepared_table(spark: SparkSession, data_dir: str):
    """Fit preparation on training rows and return (prep model, prepared rows of every split)."""
    base = model_input(spark, data_dir)
    prep = fit_prep(base.where(F.col("split") == "train"))
    return prep, prep.transform(base).select(PREPARED_COLUMNS)


def prepared_splits(spark: SparkSession, data_dir: str, *splits: str) -> tuple[PipelineModel, list[DataFrame]]:
    """Fit preparation on training rows and return it with the prepared rows of each of ``splits``.

    Rows are chosen before they are prepared, because a filter on prepared rows does not reach the
    scan: every split would be read, and the wanted one would lie in a few of the tasks.
    """
    base = model_input(spark, data_dir)
    train = base.where(F.col("split") == "train")
    prep = fit_prep(train)
    rows = [spread(train) if s == "train" else base.where(F.col("split") == s) for s in splits]
    return prep, [prep.transform(r).select(PREPARED_COLUMNS) for r in rows]


def model_input_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full modelling stage: flights with a UTC departure, gaps filled, and their feature vectors."""
    table = stage_table(*tables(spark, data_dir, "flights", "airports", "stations", "zones", "weather"))
    base = checkpoint_stage(table, "model_stage", partition_by=["split"])
    prep = fit_prep(base.where(F.col("split") == "train"), STAGE_NUMERIC_FEATURES, STAGE_CATEGORIES,
                    [*HISTORY_FEATURES, *STAGE_MARKS])
    return prep.transform(base).select(*table.columns, "features")


def feature_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature vector per flight: scaled numerics, history rates and one-hot categories."""
    _, data = prepared_table(spark, data_dir)
    return data.select("flight_id", "split", "features")


# ---------------------------------------------------------------- models

def _scorable(df: DataFrame) -> DataFrame:
    """Rows a regressor may train on or score: not cancelled, with a target."""
    return df.where((F.col("is_cancelled") == 0) & F.col("DEP_DELAY_NEW").isNotNull())


def _estimator(make, prep):
    """A new estimator; the perceptron needs the length of the feature vector."""
    perceptron = getattr(make, "func", make) is est.mlp_classifier
    return make(len(slot_names(prep))) if perceptron else make()


def fit_cached(estimator, train: DataFrame):
    """Fit on ``train``, which is kept meanwhile because every estimator reads it several times."""
    train.cache()
    model = estimator.fit(train)
    train.unpersist()
    return model


def _classify(spark: SparkSession, data_dir: str, make) -> DataFrame:
    prep, (train, test) = prepared_splits(spark, data_dir, "train", "test")
    scored = fit_cached(_estimator(make, prep), train).transform(test)
    return scored.select("flight_id", F.col("prediction").cast("double"),
                         vector_to_array("probability")[1].alias("p_delayed"))


def _regress(spark: SparkSession, data_dir: str, make) -> DataFrame:
    _, (train, test) = prepared_splits(spark, data_dir, "train", "test")
    model = fit_cached(make(), _scorable(train))
    scored = model.transform(_scorable(test))
    return scored.select("flight_id", F.col("prediction").cast("double"))


def logistic_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic regression of the outcome label (10 iterations, unregularised)."""
    return _classify(spark, data_dir, est.logistic_regression)


def tree_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree (depth 5, Gini) predicting the outcome label."""
    return _classify(spark, data_dir, est.tree_classifier)


def forest_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 50 depth-5 trees predicting the outcome label."""
    return _classify(spark, data_dir, est.forest_classifier)


def mlp_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perceptron with hidden layers of 5 and 4 units predicting the outcome label."""
    return _classify(spark, data_dir, est.mlp_classifier)


def linear_delay_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear regression of departure delay minutes (regParam 0.2, elastic net 0.8)."""
    return _regress(spark, data_dir, est.linear_regression)


def tree_delay_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression tree (depth 5) of departure delay minutes."""
    return _regress(spark, data_dir, est.tree_regressor)


def forest_delay_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 20 depth-5 regression trees of departure delay minutes."""
    return _regress(spark, data_dir, est.forest_regressor)


def gbt_delay_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (20 rounds, depth 5, step 0.1) of departure delay minutes."""
    return _regress(spark, data_dir, est.gbt_regressor)


# ---------------------------------------------------------------- search and validation

GRIDS = {
    "logistic": (est.logistic_regression, {"regParam": [0.0, 0.1], "elasticNetParam": [0.0, 0.5]}, "c"),
    "tree_classifier": (est.tree_classifier, {"maxDepth": [3, 5], "impurity": ["gini", "entropy"]}, "c"),
    "linear": (est.linear_regression, {"regParam": [0.0, 0.2], "elasticNetParam": [0.0, 0.8]}, "r"),
}
#: Models fitted at the same time.
FITS_AT_ONCE = 4
RESULT_SCHEMA = ("model string, params string, sampling string, split string, accuracy double, "
                 "weighted_f1 double, f1_delayed double, mae double, rmse double, r2 double")


def _rebalanced(train: DataFrame, mode: str) -> DataFrame:
    if mode == "under":
        return sampling.undersample(train, "label", "flight_id", SAMPLE_SEED, 1)
    if mode == "over":
        return sampling.oversample(train, "label", "flight_id", SAMPLE_SEED, 0).drop("copy_no")
    return train


def in_parallel(jobs: Sequence[Callable[[], object]], at_once: int = FITS_AT_ONCE) -> list:
    """Results of ``jobs`` in their order; several of them submit their Spark jobs at the same time.

    Fits on few rows leave most of a cluster idle, so other fits fill the gaps. Fits on many
    rows keep it busy alone, and each needs the memory for its own form of them.
    """
    inherit = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(at_once) as pool:
        return [f.result() for f in [pool.submit(inherit(job)) for job in jobs]]


def grid_search(train: DataFrame, validate: DataFrame, grids=GRIDS) -> list[tuple]:
    """Fit every parameter combination and score it on ``validate``; one result tuple per fit.

    Classifiers are tried with no rebalancing, undersampling and
    oversampling of the training rows; regressors train on scorable rows.
    """
    def fit(name: str, make, kind: str, mode: str, rows: DataFrame, params: dict) -> tuple:
        model = make(**params).fit(rows)
        label = ",".join(f"{k}={params[k]}" for k in sorted(params))
        if kind == "c":
            m = classification_summary(model.transform(validate)).first()
            return name, label, mode, "validate", m["accuracy"], m["weighted_f1"], m["f1_delayed"], None, None, None
        m = regression_metrics(model.transform(_scorable(validate)), "DEP_DELAY_NEW").first()
        return name, label, mode, "validate", None, None, None, m["mae"], m["rmse"], m["r2"]

    train.cache()
    sets = {mode: _rebalanced(train, mode).cache() for mode in ("none", "under", "over")}
    minutes, jobs = _scorable(train), []
    for name, (make, grid, kind) in grids.items():
        for mode in sets if kind == "c" else ["none"]:
            for values in product(*[grid[k] for k in sorted(grid)]):
                jobs.append(partial(fit, name, make, kind, mode, sets[mode] if kind == "c" else minutes,
                                    dict(zip(sorted(grid), values))))
    results = in_parallel(jobs, 1 if training_tasks(train) else FITS_AT_ONCE)
    for rows in (*sets.values(), train):
        rows.unpersist()
    return results


def model_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid combination of the logistic, tree and linear families scored on the validation year."""
    _, (train, validate) = prepared_splits(spark, data_dir, "train", "validate")
    results = grid_search(train, validate.cache())
    validate.unpersist()
    return spark.createDataFrame(results, RESULT_SCHEMA)


@dataclass(frozen=True)
class Candidate:
    """A model to compare: how to make it, whether it predicts minutes, and how its training rows are rebalanced."""

    make: Callable
    minutes: bool = False
    sampling: str = "none"


def score(model, rows: DataFrame, minutes: bool) -> dict:
    """Number of scored rows and the metrics that apply to the kind of model."""
    pred = model.transform(_scorable(rows) if minutes else rows)
    if minutes:
        return regression_metrics(pred, TARGET).first().asDict()
    chance = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    pred = pred.select(LABEL, "prediction", chance.alias("p_delayed")).cache()
    found = {"n": pred.count()} | classification_summary(pred).first().asDict()
    found["auc"] = roc_auc(pred.withColumn("delayed", F.col(LABEL) == 1), "p_delayed", "delayed").first()["auc"]
    pred.unpersist()
    return found


def compare_over_blocks(train: DataFrame, test: DataFrame, candidates: Sequence[Candidate],
                        prepare: Callable[[DataFrame], PipelineModel] = fit_prep, k: int = 5) -> list[list[tuple[int, dict]]]:
    """Validate every candidate over the same consecutive time blocks, then score its best model on ``test``.

    Each fold fits its preparation once, on its earlier 70 %, and writes its prepared rows; all
    candidates are fitted on them side by side and score the later 30 %, so nothing trains on rows
    after its validation rows. Returns per candidate (fold, metrics) for folds 1 to ``k`` and the
    test rows as fold 0. The best fold has the highest weighted F1 or the lowest mean absolute
    error, and the lowest number among equals.
    """
    columns = ["flight_id", LABEL, "is_cancelled", TARGET, "features"]
    folds = checkpoint_stage(sampling.blocked_folds(train, "dep_utc", k), "blocked_folds")
    preps, results, models = {}, [[] for _ in candidates], {}

    def fit_and_score(i: int, fold: int, rows: DataFrame) -> dict:
        c, known = candidates[i], spread(rows.where(F.col("role") == "train"))
        known = _scorable(known) if c.minutes else _rebalanced(known, c.sampling)
        models[i, fold] = _estimator(c.make, preps[fold]).fit(known)
        return score(models[i, fold], rows.where(F.col("role") == "validate"), c.minutes)

    for fold in range(1, k + 1):
        part = folds.where(F.col("fold") == fold)
        preps[fold] = prepare(part.where(F.col("role") == "train"))
        ready = checkpoint_stage(preps[fold].transform(part).select("role", *columns), "prepared_fold", partition_by=["role"])
        at_once = 1 if training_tasks(ready.where(F.col("role") == "train")) else FITS_AT_ONCE
        found = in_parallel([partial(fit_and_score, i, fold, ready) for i in range(len(candidates))], at_once)
        for i, metrics in enumerate(found):
            results[i].append((fold, metrics))

    def loss(minutes: bool, result: tuple[int, dict]) -> tuple:
        value = result[1]["mae" if minutes else "weighted_f1"]
        return value is None, (value or 0.0) * (1 if minutes else -1), result[0]

    best = [min(found, key=partial(loss, c.minutes))[0] for c, found in zip(candidates, results)]
    ready = {fold: checkpoint_stage(preps[fold].transform(test).select(*columns), "prepared_test") for fold in set(best)}
    final = in_parallel([partial(score, models[i, fold], ready[fold], c.minutes) for i, (c, fold) in enumerate(zip(candidates, best))])
    return [[*found, (0, metrics)] for found, metrics in zip(results, final)]


def cross_validate(base: DataFrame, make, minutes: bool = False, mode: str = "none", k: int = 5) -> list[tuple]:
    """:func:`compare_over_blocks` for one model over the training years, as (fold, n_scored, metrics)."""
    (found,) = compare_over_blocks(base.where(F.col("split") == "train"), base.where(F.col("split") == "test"),
                                   [Candidate(make, minutes, mode)], k=k)
    return [(fold, m["n"], m) for fold, m in found]


def blocked_cross_validation(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Tree classifier cross-validated over consecutive time blocks; the best fold's model scores 2021."""
    results = cross_validate(model_input(spark, data_dir), est.tree_classifier, k=k)
    return spark.createDataFrame([(fold, n, m["accuracy"], m["weighted_f1"]) for fold, n, m in results],
                                 "fold int, n_scored bigint, accuracy double, weighted_f1 double")


ANALYSIS_CATEGORIES = [*STAGE_CATEGORIES, "holiday_in2DayRange"]
#: Weather inputs that others stand in for, as they are strongly correlated with them.
DUPLICATE_MEASUREMENTS = ["HourlyStationPressure", "HourlyDewPointTemperature", "HourlyWetBulbTemperature",
                          "HourlyPressureChange", "HourlyWindGustSpeed"]
REDUCED_NUMERIC_FEATURES = [c for c in STAGE_NUMERIC_FEATURES if c.partition("_")[2] not in DUPLICATE_MEASUREMENTS]

_LOGISTIC = partial(est.logistic_regression, regParam=0.2, elasticNetParam=0.0)
_LINEAR = partial(est.linear_regression, maxIter=20)
FINALISTS = {
    ("logistic", "none"): Candidate(_LOGISTIC),
    **{("tree", mode): Candidate(est.tree_classifier, sampling=mode) for mode in ("none", "under", "over")},
    ("forest", "none"): Candidate(partial(est.forest_classifier, impurity="entropy")),
    ("perceptron", "none"): Candidate(partial(est.mlp_classifier, maxIter=5)),
    ("linear", "none"): Candidate(_LINEAR, minutes=True),
}


def analysis_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that took place, with all inputs of the modelling stage, written by year."""
    table = stage_table(*tables(spark, data_dir, "flights", "airports", "stations", "zones", "weather"))
    stage = checkpoint_stage(table.where("is_cancelled = 0").withColumn("flight_year", F.col("YEAR")), "analysis_flights",
                             partition_by=["flight_year"])
    return stage.select(*table.columns, "flight_year")


def prepare_analysis(train: DataFrame, numeric: Sequence[str] = STAGE_NUMERIC_FEATURES) -> PipelineModel:
    """Preparation of all categories and the ``numeric`` inputs, with the aircraft's history."""
    return fit_prep(train, numeric, ANALYSIS_CATEGORIES)


def final_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five kinds of model cross-validated over time blocks up to 2020; the best of each scores 2021.

    The tree is also trained on undersampled and oversampled rows, as few flights are delayed.
    """
    flights = analysis_flights(spark, data_dir)
    results = compare_over_blocks(flights.where(F.col("flight_year") < TEST_YEAR), flights.where(F.col("flight_year") == TEST_YEAR),
                                  list(FINALISTS.values()), prepare_analysis)
    measures = ["accuracy", "weighted_f1", "f1_delayed", "auc", "mae", "rmse", "r2"]
    rows = [(*name, fold, m["n"], *[m.get(c) for c in measures])
            for name, found in zip(FINALISTS, results) for fold, m in found]
    return spark.createDataFrame(rows, "model string, sampling string, fold int, n_scored bigint, "
                                 + ", ".join(f"{c} double" for c in measures))


def reduced_feature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the logistic and the linear model do as well without weather inputs that duplicate others.

    Both are fitted on flights up to 2019 and score those of 2020.
    """
    flights = analysis_flights(spark, data_dir)
    train, later = flights.where(F.col("flight_year") <= TRAIN_LAST_YEAR), flights.where(F.col("flight_year") == VALIDATE_YEAR)
    jobs, names = [], []

    def fit_and_score(make, minutes: bool, known: DataFrame, unseen: DataFrame) -> dict:
        known = spread(known)
        return score(make().fit(_scorable(known) if minutes else known), unseen, minutes)

    for feature_set, numeric in (("full", STAGE_NUMERIC_FEATURES), ("reduced", REDUCED_NUMERIC_FEATURES)):
        prep = prepare_analysis(train, numeric)
        known, unseen = (checkpoint_stage(prep.transform(rows).select("flight_id", LABEL, "is_cancelled", TARGET, "features"), "prepared_set")
                         for rows in (train, later))
        for model, make, minutes in (("logistic", _LOGISTIC, False), ("linear", _LINEAR, True)):
            names.append((model, feature_set, len(numeric) + len(HISTORY_FEATURES)))
            jobs.append(partial(fit_and_score, make, minutes, known, unseen))
    measures = ["accuracy", "weighted_f1", "auc", "mae", "rmse"]
    rows = [(*name, m["n"], *[m.get(c) for c in measures]) for name, m in zip(names, in_parallel(jobs, 1 if training_tasks(train) else FITS_AT_ONCE))]
    return spark.createDataFrame(rows, "model string, feature_set string, n_numeric int, n_scored bigint, "
                                 + ", ".join(f"{c} double" for c in measures))


def delay_alert_cutoffs(spark: SparkSession, data_dir: str, step: int = 5) -> DataFrame:
    """From which delay probability to alert airport staff, as the classifier itself announces few delays.

    Counts alerts and hits per split at every cutoff; the one with the best F1 on validation
    flights is marked as chosen. One group-by over probability steps gives the counts of all
    cutoffs, as a flight is alerted at every cutoff up to its own step.
    """
    _, (train, validate, test) = prepared_splits(spark, data_dir, "train", "validate", "test")
    model = fit_cached(est.tree_classifier(), train)
    chance = vector_to_array("probability")[1]
    reached = F.aggregate(F.array(*[F.lit(c) for c in range(step, 100, step)]), F.lit(0),
                          lambda n, c: n + (chance >= c / F.lit(100.0)).cast("int"))
    steps = (model.transform(validate.union(test)).groupBy("split", reached.alias("reached"))
             .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col(LABEL) == 1).alias("delayed")).collect())
    rows = []
    for split in ("validate", "test"):
        own = [r for r in steps if r["split"] == split]
        n, delayed = sum(r["flights"] for r in own), sum(r["delayed"] for r in own)
        for place, cutoff in enumerate(range(step, 100, step), 1):
            alerts = sum(r["flights"] for r in own if r["reached"] >= place)
            hits = sum(r["delayed"] for r in own if r["reached"] >= place)
            f1 = 2 * hits / (alerts + delayed) if alerts + delayed else None
            rows.append((split, cutoff, n, delayed, alerts, hits, hits / alerts if alerts else None,
                         hits / delayed if delayed else None, f1))
    best = min((r for r in rows if r[0] == "validate"), key=lambda r: (-(r[8] or 0.0), r[1]))[1]
    return spark.createDataFrame([(*r, r[1] == best) for r in rows],
                                 "split string, cutoff_pct int, n_scored bigint, n_delayed bigint, n_alerts bigint, n_hits bigint, "
                                 "precision double, recall double, f1 double, chosen boolean")


def stacked_delay_model(spark: SparkSession, data_dir: str, first_stage_last_year: int = 2018) -> DataFrame:
    """Tree classifier on earlier training years feeding its predicted label to the delay regressor.

    Stage two trains on the last training year, so its stage-one input is
    always an out-of-sample prediction.
    """
    _, (train, test) = prepared_splits(spark, data_dir, "train", "test")
    year = F.year("dep_utc")
    stage_one = fit_cached(est.tree_classifier(), train.where(year <= first_stage_last_year))

    def with_class(df: DataFrame) -> DataFrame:
        return stage_one.transform(df).drop("rawPrediction", "probability") \
            .withColumnRenamed("prediction", "class_prediction")

    second = with_class(_scorable(train.where(year > first_stage_last_year)))
    encoder = OneHotEncoder(inputCol="class_prediction", outputCol="class_ohe", handleInvalid="keep").fit(second)
    assembler = VectorAssembler(inputCols=["features", "class_ohe"], outputCol="stacked")
    regressor = est.linear_regression().setFeaturesCol("stacked")
    model = regressor.fit(assembler.transform(encoder.transform(second)))
    test = assembler.transform(encoder.transform(with_class(_scorable(test))))
    return model.transform(test).select("flight_id", F.col("class_prediction").cast("double"),
                                        F.col("prediction").cast("double"))


def cascade_delay_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay minutes only for flights classified as delayed: 0 when on time, NULL when cancelled."""
    _, (train, test) = prepared_splits(spark, data_dir, "train", "test")
    train.cache()
    classifier = est.tree_classifier().fit(train)
    regressor = est.linear_regression().fit(_scorable(train))
    train.unpersist()
    classified = classifier.transform(test).select("flight_id", "features",
                                                   F.col("prediction").alias("class_prediction"))
    both = regressor.transform(classified)
    minutes = (F.when(F.col("class_prediction") == 1, F.greatest(F.col("prediction"), F.lit(0.0)))
               .when(F.col("class_prediction") == 0, F.lit(0.0)))
    return both.select("flight_id", F.col("class_prediction").cast("double"), minutes.alias("minutes"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named, ranked importances of the tree classifier's input slots."""
    prep, (train,) = prepared_splits(spark, data_dir, "train")
    model = fit_cached(est.tree_classifier(), train)
    names = feature_names(prep)
    importances = model.featureImportances.toArray().tolist()
    rows = sorted(zip(names, importances), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(n, float(v), i + 1) for i, (n, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")


def coefficient_rows(names: list[str], coefficients: list[float], intercept: float) -> list[tuple]:
    """(feature, coefficient, rank) by falling weight, then the intercept without a rank."""
    rows = sorted(zip(names, coefficients, strict=True), key=lambda r: (-abs(r[1]), r[0]))
    return [(n, float(v), i + 1) for i, (n, v) in enumerate(rows)] + [("(intercept)", float(intercept), None)]


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named, ranked weights of the linear regression of delay minutes, with its intercept."""
    prep, (train,) = prepared_splits(spark, data_dir, "train")
    model = fit_cached(est.linear_regression(), _scorable(train))
    rows = coefficient_rows(feature_names(prep), model.coefficients.toArray().tolist(), model.intercept)
    return spark.createDataFrame(rows, "feature string, coefficient double, rank int")


# ---------------------------------------------------------------- SQL twins
_U = "(('0x' || substr(md5('42:' || CAST(flight_id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0)"

_SPLIT_FLIGHTS_SQL = f"""
d AS ({DEPARTURE_TIMES_SQL}),
o AS (SELECT DISTINCT flight_id, {', '.join(CATEGORICAL_FEATURES)}, DEP_DELAY, CANCELLED FROM flights),
x AS (SELECT d.flight_id, d.dep_utc, {', '.join('o.' + c for c in CATEGORICAL_FEATURES)},
             CAST(CASE WHEN o.CANCELLED = 1 THEN 2 WHEN o.DEP_DELAY >= 15 THEN 1 ELSE 0 END AS INTEGER) AS label,
             CASE WHEN year(d.dep_utc) <= 2019 THEN 'train' WHEN year(d.dep_utc) = 2020 THEN 'validate'
                  WHEN year(d.dep_utc) = 2021 THEN 'test' END AS split
      FROM d JOIN o USING (flight_id)),
t AS (SELECT * FROM x WHERE split = 'train')
"""

TEMPORAL_SPLIT_SQL = f"WITH {_SPLIT_FLIGHTS_SQL} SELECT flight_id, split FROM x WHERE split IS NOT NULL"

HASH_SAMPLE_SQL = f"SELECT DISTINCT flight_id FROM flights WHERE {_U} < 0.1"

UNDERSAMPLE_MAJORITY_SQL = f"""
WITH {_SPLIT_FLIGHTS_SQL},
c AS (SELECT label, count(*) AS n_c FROM t GROUP BY label),
k AS (SELECT max(n_c) FILTER (WHERE label = 1) AS n1 FROM c)
SELECT t.flight_id, t.label FROM t JOIN c USING (label), k WHERE c.n_c <= k.n1 OR {_U} < k.n1 / c.n_c
"""

OVERSAMPLE_MINORITY_SQL = f"""
WITH {_SPLIT_FLIGHTS_SQL},
c AS (SELECT label, count(*) AS n_c FROM t GROUP BY label),
k AS (SELECT max(n_c) FILTER (WHERE label = 0) AS n0 FROM c),
r AS (SELECT t.flight_id, t.label,
             CASE WHEN c.n_c < k.n0 THEN CAST(floor(k.n0 / c.n_c) AS INTEGER)
                  + CASE WHEN {_U} < k.n0 / c.n_c - floor(k.n0 / c.n_c) THEN 1 ELSE 0 END ELSE 1 END AS copies
      FROM t JOIN c USING (label), k)
SELECT flight_id, label, CAST(unnest(range(1, copies + 1)) AS INTEGER) AS copy_no FROM r
"""

BLOCKED_FOLDS_SQL = f"""
WITH {_SPLIT_FLIGHTS_SQL},
v AS (SELECT * FROM t WHERE dep_utc IS NOT NULL),
r AS (SELECT flight_id, dep_utc, rank() OVER (ORDER BY dep_utc) - 1 AS r, count(*) OVER () AS n FROM v),
f AS (SELECT *, CAST(floor(5 * r / n) + 1 AS INTEGER) AS fold FROM r),
q AS (SELECT *, rank() OVER (PARTITION BY fold ORDER BY dep_utc) - 1 AS q, count(*) OVER (PARTITION BY fold) AS m
      FROM f)
SELECT flight_id, fold, CASE WHEN q >= floor(0.7 * m) THEN 'validate' ELSE 'train' END AS role FROM q
"""

_MELT_TRAIN = " UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value FROM t"
                                 for c in CATEGORICAL_FEATURES)

CATEGORY_INDEX_SQL = f"""
WITH {_SPLIT_FLIGHTS_SQL},
m AS ({_MELT_TRAIN}),
c AS (SELECT feature, value, count(*) AS n FROM m WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1 AS INTEGER) AS index
FROM c
UNION ALL
SELECT feature, NULL, CAST(count(*) AS INTEGER) FROM c GROUP BY feature
"""

ONE_HOT_ENCODING_SQL = f"""
WITH idx AS ({CATEGORY_INDEX_SQL}), {_SPLIT_FLIGHTS_SQL},
m AS ({" UNION ALL ".join(f"SELECT flight_id, '{c}' AS feature, CAST({c} AS VARCHAR) AS value FROM x"
                          for c in CATEGORICAL_FEATURES)})
SELECT m.flight_id, m.feature, s.index AS size, i.index AS slot
FROM m LEFT JOIN idx i ON i.feature = m.feature AND i.value = m.value
LEFT JOIN idx s ON s.feature = m.feature AND s.value IS NULL
"""


def _standardize_sql() -> str:
    from tarmac.plans.enrichment import enrichment_sql
    from tarmac.plans.weather_text import duck_number_sql
    from tarmac.presets import MEASUREMENT_TYPES, SCRUBBED_MEASUREMENTS
    typed = ["CAST(DISTANCE AS DOUBLE) AS DISTANCE"]
    for side in ("origin", "dest"):
        for m in MEASUREMENT_TYPES:
            typed.append(f"CAST({duck_number_sql(f'{side}_{m}', MEASUREMENT_TYPES[m], m in SCRUBBED_MEASUREMENTS)}"
                         f" AS DOUBLE) AS {side}_{m}")
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in NUMERIC_FEATURES)
    rows = " UNION ALL ".join(
        f"SELECT t.flight_id, '{c}' AS feature, s.m_{c} AS mean, s.s_{c} AS stddev, "
        f"CASE WHEN t.{c} IS NULL THEN NULL WHEN s.s_{c} IS NULL OR s.s_{c} = 0 THEN 0.0 "
        f"ELSE (t.{c} - s.m_{c}) / s.s_{c} END AS z FROM t, s" for c in NUMERIC_FEATURES)
    return f"""
WITH e AS MATERIALIZED ({enrichment_sql(', du.DISTANCE')}),
t AS MATERIALIZED (SELECT flight_id, dep_utc, {', '.join(typed)} FROM e),
s AS MATERIALIZED (SELECT {stats} FROM t WHERE year(dep_utc) <= 2019)
{rows}
"""


STANDARDIZE_FEATURES_SQL = _standardize_sql()
