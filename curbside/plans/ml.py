"""Feature tables and model jobs for high-ticket days and violation codes.

Each job takes a SparkSession and the folder of city tables and returns a
DataFrame. Feature tables are stored under the session's checkpoint folder
and reused while the files they were built from stay the same, which also cuts
their lineage before the iterative model fits.
"""

from __future__ import annotations

import hashlib
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import analytics as A
from curbside.operators import features as FE
from curbside.operators import models as M
from curbside.plans import common
from curbside.plans.sql_parts import CLEANED_ALL_CTE, CLEANED_CTE, CONVERTED_CTE
from curbside.session import checkpoint_root
from curbside.sources.tables import files_version, materialize


# Column lists of the stored feature tables; a change of either gives a new
# storage path, so a stale copy with other columns is never reused.
_FEATURE_LAYOUT = {
    "high_ticket": FE.HIGH_TICKET_FEATURES + ["high_ticket_day"],
    "violation_code": FE.VIOLATION_FEATURES + ["violation_code"],
}


# Tables that each stored feature table is built from.
_FEATURE_INPUTS = {
    "high_ticket": ["tickets_raw", "permitted_events", "street_dictionary", "weather_hourly"],
    "violation_code": ["tickets_raw"],
}

# Raise when the feature computation changes, so stored tables are rebuilt.
FEATURE_VERSION = "1"


def _tag(spark: SparkSession, folder: str, name: str, *versions: str) -> str:
    """Names a stored result by its columns, the given versions and the present state of its input files."""
    inputs = files_version(spark, [f"{folder.rstrip('/')}/{table}.parquet" for table in _FEATURE_INPUTS[name]])
    spec = [folder.rstrip("/"), inputs, FEATURE_VERSION, *versions, *_FEATURE_LAYOUT[name]]
    return hashlib.sha1("|".join(spec).encode()).hexdigest()[:12]


def _store(spark: SparkSession, folder: str, name: str) -> str:
    return f"{checkpoint_root(spark)}/features/{name}-{_tag(spark, folder, name)}"


def high_ticket_day_labels(spark: SparkSession, folder: str) -> DataFrame:
    return FE.high_ticket_day_labels(A.daily_ticket_counts(common.cleaned_tickets(spark, folder)))


HIGH_TICKET_DAY_LABELS_SQL = f"""
WITH {CONVERTED_CTE}, {CLEANED_ALL_CTE}, {CLEANED_CTE},
d AS (SELECT violation_county AS borough, issue_day, count(*) AS n FROM cleaned WHERE violation_county IS NOT NULL GROUP BY ALL)
SELECT borough, issue_day, n, n > (SELECT median(n) FROM d) AS high_ticket_day FROM d
"""


def build_high_ticket_features(spark: SparkSession, folder: str) -> DataFrame:
    labels = high_ticket_day_labels(spark, folder)
    return FE.high_ticket_features(
        labels, common.prepared_permitted_events(spark, folder), A.daily_rain(common.prepared_weather(spark, folder))
    )


def high_ticket_features(spark: SparkSession, folder: str) -> DataFrame:
    """The stored borough-day feature table (built on first use)."""
    return materialize(spark, _store(spark, folder, "high_ticket"), lambda: build_high_ticket_features(spark, folder))


def violation_code_features(spark: SparkSession, folder: str) -> DataFrame:
    """The stored per-ticket feature table (built on first use)."""
    return materialize(
        spark, _store(spark, folder, "violation_code"), lambda: FE.violation_code_features(common.cleaned_tickets(spark, folder))
    )


def violation_code_variant_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-ticket features without vehicle and sign details: place, weekday, time of day and make."""
    return FE.violation_code_variant_features(common.cleaned_tickets(spark, folder))


VIOLATION_CODE_VARIANT_FEATURES_SQL = f"""
WITH {CONVERTED_CTE}, {CLEANED_ALL_CTE}, {CLEANED_CTE},
f AS (SELECT summons_number, violation_county AS borough, violation_precinct AS precinct, street_name,
             CAST(isodow(issue_date) - 1 AS INTEGER) AS day_of_week,
             CASE WHEN hour(issue_date) BETWEEN 6 AND 11 THEN 'morning' WHEN hour(issue_date) BETWEEN 12 AND 17 THEN 'afternoon'
                  WHEN hour(issue_date) >= 18 THEN 'evening' ELSE 'night' END AS time_of_day,
             vehicle_make, violation_code
      FROM cleaned)
SELECT * FROM f WHERE borough IS NOT NULL AND precinct IS NOT NULL AND street_name IS NOT NULL AND day_of_week IS NOT NULL
                  AND vehicle_make IS NOT NULL AND violation_code IS NOT NULL
"""


def high_ticket_citywide_features(spark: SparkSession, folder: str) -> DataFrame:
    """Days with more tickets in the whole city than the median day, by weekday and month."""
    return FE.high_ticket_citywide_features(common.cleaned_tickets(spark, folder))


HIGH_TICKET_CITYWIDE_FEATURES_SQL = f"""
WITH {CONVERTED_CTE}, {CLEANED_ALL_CTE}, {CLEANED_CTE},
d AS (SELECT issue_day, count(*) AS n FROM cleaned WHERE issue_day IS NOT NULL GROUP BY ALL)
SELECT issue_day, CAST(isodow(issue_day) - 1 AS INTEGER) AS day_of_week, CAST(month(issue_day) AS INTEGER) AS month,
       CAST(n > (SELECT median(n) FROM d) AS INTEGER) AS high_ticket_day FROM d
"""


def _high_ticket_input(spark, folder):
    feats = high_ticket_features(spark, folder)
    return feats.withColumn("row_key", F.concat_ws("|", "borough", F.col("issue_day").cast("string")))


def _violation_input(spark, folder):
    """The features with their row keys, stored since each fit reads them several times."""
    feats = violation_code_features(spark, folder)
    return materialize(
        spark, f"{_store(spark, folder, 'violation_code')}-keyed",
        lambda: FE.with_unique_row_key(feats, "summons_number", FE.VIOLATION_FEATURES + ["violation_code"]),
    )


VIOLATION_NUMERIC = [c for c in FE.VIOLATION_FEATURES if c not in FE.VIOLATION_CATEGORICAL]


# Raise when a model or its split changes, so stored results are refitted.
MODEL_VERSION = "5"


def _fitted(spark: SparkSession, folder: str, task: str, model: str, fit) -> M.Fitted:
    """Fit one model once per input folder: predictions and wall times are
    stored under the checkpoint folder and reused by later reports on the same
    files, such as the model comparison."""
    base = f"{checkpoint_root(spark)}/models/{task}-{model}-{_tag(spark, folder, task, MODEL_VERSION)}"
    fitted = cache(fit)
    predictions = materialize(spark, f"{base}/predictions", lambda: fitted().predictions)
    seconds = materialize(
        spark, f"{base}/seconds", lambda: spark.createDataFrame([(fitted().fit_seconds, fitted().predict_seconds)], "fit double, predict double")
    )
    return M.Fitted(predictions, *seconds.first())


def _high_ticket_model(spark, folder, model):
    data = _high_ticket_input(spark, folder)
    fitters = {
        "logistic": lambda: M.fit_logistic(data, FE.HIGH_TICKET_FEATURES, "high_ticket_day"),
        "boosted": lambda: M.fit_boosted_classifier(data, FE.HIGH_TICKET_FEATURES, "high_ticket_day"),
        "sgd": lambda: M.fit_sgd(data, FE.HIGH_TICKET_FEATURES, "high_ticket_day"),
    }
    return _fitted(spark, folder, "high_ticket", model, fitters[model])


def _violation_model(spark, folder, model):
    data = _violation_input(spark, folder)
    cat = FE.VIOLATION_CATEGORICAL
    fitters = {
        "logistic": lambda: M.fit_logistic(data, VIOLATION_NUMERIC, "violation_code", cat, multiclass=True),
        "boosted": lambda: M.fit_boosted_classifier(data, VIOLATION_NUMERIC, "violation_code", cat),
        "sgd": lambda: M.fit_sgd(data, VIOLATION_NUMERIC, "violation_code", cat),
    }
    return _fitted(spark, folder, "violation_code", model, fitters[model])


def high_ticket_logistic(spark: SparkSession, folder: str) -> DataFrame:
    return _high_ticket_model(spark, folder, "logistic").predictions


def high_ticket_boosted(spark: SparkSession, folder: str) -> DataFrame:
    return _high_ticket_model(spark, folder, "boosted").predictions


def high_ticket_sgd(spark: SparkSession, folder: str) -> DataFrame:
    return _high_ticket_model(spark, folder, "sgd").predictions


def high_ticket_boosted_regressor(spark: SparkSession, folder: str) -> DataFrame:
    return M.fit_boosted_regressor(high_ticket_features(spark, folder), FE.HIGH_TICKET_FEATURES, "high_ticket_day")


def violation_code_logistic(spark: SparkSession, folder: str) -> DataFrame:
    return _violation_model(spark, folder, "logistic").predictions


def violation_code_boosted(spark: SparkSession, folder: str) -> DataFrame:
    return _violation_model(spark, folder, "boosted").predictions


def violation_code_sgd(spark: SparkSession, folder: str) -> DataFrame:
    return _violation_model(spark, folder, "sgd").predictions


def _comparison(spark, fitted_by_model) -> DataFrame:
    rows = [
        (name, float(M.score_accuracy(f.predictions)), float(f.fit_seconds), float(f.predict_seconds))
        for name, f in fitted_by_model.items()
    ]
    return spark.createDataFrame(rows, "model string, accuracy double, fit_seconds double, predict_seconds double")


def compare_high_ticket_models(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy, fit and prediction wall time of the three high-ticket models."""
    return _comparison(spark, {m: _high_ticket_model(spark, folder, m) for m in ("logistic", "boosted", "sgd")})


def compare_violation_code_models(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy, fit and prediction wall time of the three violation-code models."""
    return _comparison(spark, {m: _violation_model(spark, folder, m) for m in ("logistic", "boosted", "sgd")})


def _high_ticket_features_sql() -> str:
    from curbside.plans.linking import _WEATHER_CTE, PREPARE_PERMITTED_EVENTS_SQL

    dummies = ", ".join(f"CASE WHEN lab.borough = '{b}' THEN 1 ELSE 0 END AS borough_{b}" for b in FE.BOROUGH_DUMMIES)
    return f"""
WITH {CONVERTED_CTE}, {CLEANED_ALL_CTE}, {CLEANED_CTE}, {_WEATHER_CTE}, ev AS ({PREPARE_PERMITTED_EVENTS_SQL}),
d AS (SELECT violation_county AS borough, issue_day, count(*) AS n FROM cleaned WHERE violation_county IS NOT NULL GROUP BY ALL),
lab AS (SELECT *, n > (SELECT median(n) FROM d) AS high FROM d),
ec AS (SELECT CASE borough WHEN 1 THEN 'NY' WHEN 2 THEN 'BX' WHEN 3 THEN 'K' WHEN 4 THEN 'Q' WHEN 5 THEN 'R' END AS borough,
              event_date, count(*) AS event_count FROM ev GROUP BY ALL),
rain AS (SELECT borough, date, bool_or(COALESCE(prcp > 0, false)) AS is_rainy FROM w GROUP BY ALL)
SELECT lab.borough, lab.issue_day, CAST(isodow(lab.issue_day) - 1 AS INTEGER) AS day_of_week,
       CAST(month(lab.issue_day) AS INTEGER) AS month, CAST(COALESCE(ec.event_count, 0) AS INTEGER) AS event_count,
       CAST(COALESCE(CAST(rain.is_rainy AS INTEGER), 0) AS INTEGER) AS is_rainy, {dummies},
       CAST(lab.high AS INTEGER) AS high_ticket_day
FROM lab LEFT JOIN ec ON lab.borough = ec.borough AND lab.issue_day = ec.event_date
LEFT JOIN rain ON lab.borough = rain.borough AND lab.issue_day = rain.date
"""


HIGH_TICKET_FEATURES_SQL = _high_ticket_features_sql()


def _violation_code_features_sql() -> str:
    flags = ", ".join(
        f"CASE WHEN substr(days_parking_in_effect, {i + 1}, 1) = 'Y' THEN 1 ELSE 0 END AS parking_{d}"
        for i, d in enumerate(FE.DAY_NAMES)
    )
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in FE.VIOLATION_FEATURES + ["violation_code"])
    return f"""
WITH {CONVERTED_CTE}, {CLEANED_ALL_CTE}, {CLEANED_CTE},
f AS (SELECT summons_number, violation_county, street_code, vehicle_year, plate_type,
             CAST(unregistered_vehicle AS INTEGER) AS unregistered, feet_from_curb,
             CAST(isodow(issue_date) - 1 AS INTEGER) AS weekday, CAST(COALESCE(hour(issue_date), 12) AS INTEGER) AS hour,
             CAST(COALESCE(vehicle_expiration_date < issue_day, false) AS INTEGER) AS expired, {flags}, violation_code
      FROM cleaned)
SELECT * FROM f WHERE {not_null}
"""


VIOLATION_CODE_FEATURES_SQL = _violation_code_features_sql()
