"""Declared schemas of the clinical tables and a typed Parquet reader.

Each table is one Parquet file or folder named ``<name>.parquet`` under a
tables folder.  Reading with the declared schema fixes column types at the
edge and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _DT, _I, _L, _TS, _F = (T.StringType(), T.DoubleType(), T.DateType(), T.IntegerType(),
                                T.LongType(), T.TimestampType(), T.FloatType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SIGNAL_COLUMNS = [f"x{i}" for i in range(1, 179)]

SCHEMAS: dict[str, T.StructType] = {
    "event_log": _schema(("patient_id", _S), ("event_id", _S), ("event_description", _S),
                         ("event_time", _DT), ("value", _D)),
    "mortality": _schema(("patient_id", _S), ("death_date", _DT), ("label", _I)),
    "encounters": _schema(("encounter_id", _S), ("member_id", _S), ("encounter_datetime", _S)),
    "encounter_dx": _schema(("encounter_id", _S), ("code", _S)),
    "med_orders": _schema(("member_id", _S), ("order_date", _S), ("drug_name", _S)),
    "lab_results": _schema(("member_id", _S), ("date_resulted", _S), ("result_name", _S),
                           ("numeric_result", _S)),
    "patients": _schema(("subject_id", _S), ("sex", _S), ("dob", _S), ("dod", _S)),
    "admissions": _schema(("hadm_id", _L), ("subject_id", _L), ("admittime", _TS)),
    "diagnoses_icd": _schema(("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("seq_num", _I),
                             ("icd9_code", _S)),
    "icu_mortality": _schema(("subject_id", _L), ("mortality", _I), ("split", _S)),
    "eeg_signals": _schema(("signal_id", _L), ("split", _S), *[(c, _F) for c in SIGNAL_COLUMNS],
                           ("y", _I)),
    "code_filters": _schema(("list_name", _S), ("entry", _S)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one clinical table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).event_log``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
