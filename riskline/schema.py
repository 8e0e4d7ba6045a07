"""Fixed names and schemas of the exam, request and run tables."""

from pyspark.sql import types as T

# The 13 exam measurements, in the order of the raw files.
MEASUREMENTS = [
    "age", "sex", "cp", "trestbps", "chol", "fbs", "restecg",
    "thalach", "exang", "oldpeak", "slope", "ca", "thal",
]

# Continuous measurements: capped, scaled, histogrammed and box-plotted.
CONTINUOUS = ["age", "trestbps", "chol", "thalach", "oldpeak"]

# Coded categories that the cleaning recipe dummy-encodes (first level dropped).
DUMMY_CODED = ["cp", "restecg", "slope", "thal"]

# Codes that each coded measurement may have.
CODES = {
    "sex": [0, 1],
    "cp": [1, 2, 3, 4],
    "fbs": [0, 1],
    "restecg": [0, 1, 2],
    "exang": [0, 1],
    "slope": [1, 2, 3],
    "ca": [0, 1, 2, 3],
    "thal": [3, 6, 7],
}

# Measurements used for the pairwise density profile.
PAIR_COLUMNS = ["age", "trestbps", "chol", "thalach"]

TARGET = "target"
LABEL = "label"
RECORD_ID = "record_id"

# Raw exam rows as landed from headerless text files: 17 columns.
RAW_EXAM_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("visit_ts", T.TimestampType()),
        *[T.StructField(c, T.StringType()) for c in MEASUREMENTS],
        T.StructField("target", T.IntegerType()),
    ]
)

REQUEST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("logged_ts", T.TimestampType()),
        T.StructField("pod", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("latency_s", T.DoubleType()),
    ]
)

SCORE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("sent_ts", T.TimestampType()),
        T.StructField("landed_ts", T.TimestampType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("outcome_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("item", T.IntegerType()),
        T.StructField("reported_ts", T.TimestampType()),
        T.StructField("target", T.IntegerType()),
    ]
)

SCORED_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("pred_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
    ]
)

MODEL_TERMS_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("level", T.DoubleType()),
        T.StructField("fill_value", T.DoubleType()),
        T.StructField("center", T.DoubleType()),
        T.StructField("spread", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

MODEL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("end_ts", T.TimestampType()),
        T.StructField(
            "params",
            T.ArrayType(
                T.StructType(
                    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
                )
            ),
        ),
        T.StructField("registered", T.BooleanType()),
    ]
)

RUN_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("step", T.LongType()),
        T.StructField("logged_ts", T.TimestampType()),
    ]
)

# Headline evaluation metrics, in report order.
METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc"]

# Candidate models in selection order: an earlier candidate wins a tie.
CANDIDATE_ORDER = [
    "logistic_regression",
    "random_forest",
    "random_forest_tuned",
    "linear_margin",
    "constant_baseline",
]
