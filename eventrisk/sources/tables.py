"""Typed readers for the event tables.

Every table has a declared schema, so a job never depends on inference and a
column that drifts in type fails at the scan instead of deep inside a plan.
Parquet scans prune columns and push filters down on their own; the readers
only fix names and types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D = T.DoubleType()
_I = T.IntegerType()
_L = T.LongType()
_S = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ANON_FEATURES = [f"V{i}" for i in range(1, 29)]
ALL_ANON_COLUMNS = ["Time", *ANON_FEATURES, "Amount", "Class"]

SCHEMAS: dict[str, T.StructType] = {
    "transfers": _schema(
        ("tx_id", _L), ("step", _I), ("type", _S), ("amount", _D), ("nameOrig", _S),
        ("oldbalanceOrg", _D), ("newbalanceOrig", _D), ("nameDest", _S),
        ("oldbalanceDest", _D), ("newbalanceDest", _D), ("isFraud", T.ByteType()),
        ("isFlaggedFraud", T.ByteType()),
    ),
    "card_events": _schema(
        ("event_id", _L), ("clienteID", _S), ("timestamp", T.TimestampNTZType()), ("tipo", _S),
        ("merchant", _S), ("valor", _D), ("saldo_antes", _D), ("saldo_depois", _D), ("isFraud", _I),
    ),
    "score_log": _schema(("event_id", _L), ("model", _S), ("split", _S), ("logit", _D), ("score", _D)),
    "bank_events": _schema(
        ("cliente_id", _L), ("evento_num", _I), ("tipo", _S), ("pais", _S), ("device", _S),
        ("valor", _D), ("hora", _I), ("fase_critica", _I), ("fraude", _I),
    ),
    "churn_events": _schema(("cliente_id", _L), ("evento_num", _I), ("dia", _I), ("tipo", _S), ("churn", _I)),
    "churn_snapshot": _schema(
        ("customerID", _S), ("gender", _S), ("SeniorCitizen", _I), ("tenure", _I), ("Contract", _S),
        ("PaymentMethod", _S), ("InternetService", _S), ("MonthlyCharges", _D), ("TotalCharges", _S),
        ("Churn", _S),
    ),
    "anon_card_tx": _schema(("Time", _D), *[(v, _D) for v in ANON_FEATURES], ("Amount", _D), ("Class", _I)),
    "train_history": _schema(("run_id", _S), ("epoch", _I), ("train_loss", _D), ("val_ap", _D)),
    "payee_registry": _schema(("record_id", _L), ("account", _S), ("first_step", _I)),
    "vocab": _schema(("field", _S), ("token", _S), ("code", _I)),
    "embeddings": _schema(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I)),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads ``<data_dir>/<name>.parquet``, with the declared schema when the table has one."""
    path = table_path(data_dir, name)
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, columns: list[str] | None = None) -> DataFrame:
    """CSV with a header and declared types; timestamps may mix whole seconds and microseconds."""
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )
    return df.select(*columns) if columns else df


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and inferred types, for exploratory reads of small files."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)
