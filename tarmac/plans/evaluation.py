"""Evaluation jobs over a rule-based stand-in prediction.

The rule (delayed when scheduled at 17:00 or later) is a transparent
baseline any model has to beat; scoring it exercises the same metric
operators the models use, over every distinct flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.models import metrics
from tarmac.plans.breakdowns import stand_in_prediction
from tarmac.plans.common import flight_outcomes

_DISTINCT_LABELLED = """
f AS (SELECT DISTINCT flight_id, OP_UNIQUE_CARRIER, CRS_DEP_TIME, DEP_DELAY, DEP_DELAY_NEW, CANCELLED FROM flights),
p AS (SELECT *, CAST(CASE WHEN CANCELLED = 1 THEN 2 WHEN DEP_DELAY >= 15 THEN 1 ELSE 0 END AS INTEGER) AS label,
             CAST(CASE WHEN CRS_DEP_TIME >= 1700 THEN 1 ELSE 0 END AS INTEGER) AS prediction FROM f)
"""


def _rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    f = flight_outcomes(spark, data_dir, ["CRS_DEP_TIME"])
    return f.withColumn("prediction", stand_in_prediction())


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights by true outcome label and the rule's predicted label."""
    return metrics.confusion_matrix(_rule_predictions(spark, data_dir))


CONFUSION_MATRIX_SQL = f"WITH {_DISTINCT_LABELLED} SELECT label, prediction, count(*) AS n FROM p GROUP BY 1, 2"


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, per-class precision, recall and F1, and weighted F1 of the rule."""
    return metrics.classification_metrics(_rule_predictions(spark, data_dir))


def _classification_sql() -> str:
    per_class = []
    for k in (0, 1, 2):
        per_class.append(f"""
c{k} AS (SELECT {k} AS k,
   count(*) FILTER (WHERE label = {k} AND prediction = {k}) AS tp,
   count(*) FILTER (WHERE prediction = {k}) AS pk, count(*) FILTER (WHERE label = {k}) AS ak FROM p)""")
    union = " UNION ALL ".join(f"SELECT * FROM c{k}" for k in (0, 1, 2))
    return f"""
WITH {_DISTINCT_LABELLED}, {', '.join(per_class)},
c AS ({union}),
pr AS (SELECT k, ak, CASE WHEN pk > 0 THEN tp / pk END AS prec, CASE WHEN ak > 0 THEN tp / ak END AS rec FROM c),
f1 AS (SELECT *, CASE WHEN prec IS NULL OR prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END AS f1 FROM pr),
n AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = prediction) AS correct FROM p)
SELECT 'accuracy' AS metric, CAST(NULL AS INTEGER) AS class, (SELECT correct / n FROM n) AS value
UNION ALL SELECT 'weighted_f1', NULL, (SELECT sum(coalesce(ak / (SELECT n FROM n) * f1, 0)) FROM f1)
UNION ALL SELECT 'precision', k, prec FROM f1
UNION ALL SELECT 'recall', k, rec FROM f1
UNION ALL SELECT 'f1', k, f1 FROM f1
"""


CLASSIFICATION_METRICS_SQL = _classification_sql()


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the rule 5 + 0.5 * scheduled hour, in minutes, over scored flights."""
    f = flight_outcomes(spark, data_dir, ["CRS_DEP_TIME", "DEP_DELAY_NEW"])
    f = f.where((F.col("is_cancelled") == 0) & F.col("DEP_DELAY_NEW").isNotNull())
    pred = f.withColumn("prediction", F.coalesce(5 + 0.5 * F.floor(F.col("CRS_DEP_TIME") / 100), F.lit(5.0)))
    return metrics.regression_metrics(pred, "DEP_DELAY_NEW")


REGRESSION_METRICS_SQL = f"""
WITH {_DISTINCT_LABELLED},
s AS (SELECT DEP_DELAY_NEW AS y, coalesce(5 + 0.5 * floor(CRS_DEP_TIME / 100), 5.0) AS yhat FROM p
      WHERE coalesce(CANCELLED = 1, false) = false AND DEP_DELAY_NEW IS NOT NULL),
a AS (SELECT count(*) AS n, avg(abs(yhat - y)) AS mae, avg((yhat - y) * (yhat - y)) AS mse,
             sum((yhat - y) * (yhat - y)) AS sse, var_pop(y) * count(*) AS sst FROM s)
SELECT n, mae, mse, sqrt(mse) AS rmse, CASE WHEN sst <> 0 THEN 1 - sse / sst END AS r2,
       CASE WHEN n > 2 THEN 1 - (1 - CASE WHEN sst <> 0 THEN 1 - sse / sst END) * (n - 1) / (n - 2) END AS adj_r2
FROM a
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the scheduled departure time as a delay score."""
    f = flight_outcomes(spark, data_dir, ["CRS_DEP_TIME"])
    f = f.where((F.col("is_cancelled") == 0) & F.col("CRS_DEP_TIME").isNotNull())
    return metrics.roc_auc(f.withColumn("_pos", F.col("is_delayed") == 1), "CRS_DEP_TIME", "_pos")


ROC_AUC_SQL = f"""
WITH {_DISTINCT_LABELLED},
s AS (SELECT CRS_DEP_TIME AS score, label = 1 AS pos FROM p
      WHERE coalesce(CANCELLED = 1, false) = false AND CRS_DEP_TIME IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE pos) AS n_pos, count(*) FILTER (WHERE NOT pos) AS n_neg FROM s),
w AS (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS wins
      FROM s a JOIN s b ON a.pos AND NOT b.pos)
SELECT n_pos, n_neg, CASE WHEN n_pos > 0 AND n_neg > 0 THEN wins / (n_pos * n_neg) END AS auc FROM c, w
"""


def best_config_per_group(spark: SparkSession, data_dir: str, thresholds=range(12, 21)) -> DataFrame:
    """Per carrier, the departure-hour threshold whose 'delayed from then on' rule is most accurate.

    All thresholds are scored in one aggregation; the pick is a grouped min.
    """
    f = flight_outcomes(spark, data_dir, ["OP_UNIQUE_CARRIER", "CRS_DEP_TIME"])
    hits = [F.count_if(F.coalesce(F.col("CRS_DEP_TIME") >= 100 * h, F.lit(False)) == (F.col("is_delayed") == 1))
            .alias(f"_h{h}") for h in thresholds]
    wide = f.groupBy("OP_UNIQUE_CARRIER").agg(F.count(F.lit(1)).alias("_n"), *hits)
    rows = F.array(*[F.struct(F.lit(h).alias("best_h"), F.col(f"_h{h}").alias("_hits")) for h in thresholds])
    results = wide.select("OP_UNIQUE_CARRIER", "_n", F.inline(rows)).withColumn(
        "accuracy", F.col("_hits") / F.col("_n"))
    best = metrics.best_per_group(results, ["OP_UNIQUE_CARRIER"], "accuracy", ["best_h"])
    return best.select("OP_UNIQUE_CARRIER", F.col("best_h").cast("int"), "accuracy",
                       F.lit(len(list(thresholds))).alias("n_configs"))


BEST_CONFIG_PER_GROUP_SQL = f"""
WITH {_DISTINCT_LABELLED},
h AS (SELECT unnest(range(12, 21)) AS h),
r AS (SELECT p.OP_UNIQUE_CARRIER, h.h,
             avg(CASE WHEN coalesce(CRS_DEP_TIME >= 100 * h.h, false) = coalesce(DEP_DELAY >= 15, false) THEN 1.0 ELSE 0.0 END) AS accuracy
      FROM p, h GROUP BY 1, 2),
b AS (SELECT *, row_number() OVER (PARTITION BY OP_UNIQUE_CARRIER ORDER BY accuracy DESC, h) AS rn FROM r)
SELECT OP_UNIQUE_CARRIER, CAST(h AS INTEGER) AS best_h, accuracy, 9 AS n_configs FROM b WHERE rn = 1
"""
