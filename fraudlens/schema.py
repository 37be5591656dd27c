"""Column names, schemas and fixed settings of the transaction data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Table names inside a data folder (one parquet file or folder each).
TXN_LOG = "txn_log"
TXN_INCOMING = "txn_incoming"
TXN_CSV_LINES = "txn_csv_lines"
MODEL_SPECS = "model_specs"
ENSEMBLE_SLOTS = "ensemble_slots"

KEY = "txn_id"
LABEL = "isFraud"
FLAG = "isFlaggedFraud"
TYPE = "type"
STEP = "step"
INGEST_TS = "ingest_ts"

# The five money columns, in table order.
MONEY_COLUMNS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]

# Columns the models never use: the hour and both account ids.
UNUSED_COLUMNS = ["step", "nameOrig", "nameDest"]

# Model features by their source column, in the order the ensemble job uses
# (type code first). The tree job puts the type code last instead.
FEATURE_SOURCES = ["type"] + MONEY_COLUMNS + [FLAG]

# Derived feature columns.
TYPE_CODE = "type_code"      # alphabetical code, a plain number, null -> -1
TYPE_INDEX = "type_index"    # frequency rank, a nominal category
ENSEMBLE_FEATURES = [TYPE_CODE] + MONEY_COLUMNS + [FLAG]
TREE_FEATURES = MONEY_COLUMNS + [FLAG, TYPE_INDEX]

# The hour of step s runs from STEP_ORIGIN + (s - 1) hours to STEP_ORIGIN + s hours.
STEP_ORIGIN = "2025-03-01 00:00:00"

# Header line of the raw CSV drops, and the typed schema of their eleven fields.
CSV_HEADER = (
    "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,"
    "oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"
)
CSV_COLUMNS = CSV_HEADER.split(",")
CSV_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType(), True),
        T.StructField("type", T.StringType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("nameOrig", T.StringType(), True),
        T.StructField("oldbalanceOrg", T.DoubleType(), True),
        T.StructField("newbalanceOrig", T.DoubleType(), True),
        T.StructField("nameDest", T.StringType(), True),
        T.StructField("oldbalanceDest", T.DoubleType(), True),
        T.StructField("newbalanceDest", T.DoubleType(), True),
        T.StructField("isFraud", T.IntegerType(), True),
        T.StructField("isFlaggedFraud", T.IntegerType(), True),
    ]
)

# Stored schema of the labelled history; the incoming feed has no isFraud.
TXN_LOG_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType(), False)]
    + list(CSV_SCHEMA.fields)
    + [T.StructField(INGEST_TS, T.TimestampNTZType(), False)]
)
TXN_INCOMING_SCHEMA = T.StructType([f for f in TXN_LOG_SCHEMA.fields if f.name != LABEL])

# Columns of every evaluation row, after the model name.
METRIC_COLUMNS = [
    "n", "tn", "fp", "fn", "tp",
    "accuracy", "precision", "recall", "specificity", "f1", "fpr", "tpr",
]

# Default seeds of the two split methods.
RANDOM_SPLIT_SEED = 22
EXACT_SPLIT_SEED = 42
TRAIN_SHARE = 0.8
