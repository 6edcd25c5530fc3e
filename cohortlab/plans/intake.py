"""Intake of delivered text files: judge every row, quarantine what can't be used, report the reasons.

A delivery is a folder with one entry per source: ``event_log`` and ``mortality``
as comma text without header, ``med_orders``, ``lab_results``, ``encounters`` and
``encounter_dx`` as CSV with header, and ``code_filters/<list>`` with one code per
line.  Each row gets one status, the first reason that applies, else ``ok``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.scalar import parse_iso_timestamp, parse_number
from cohortlab.operators import records as R
from cohortlab.plans.phenotyping import FILTER_LISTS
from cohortlab.session import output_dir
from cohortlab.sources.tables import SCHEMAS
from cohortlab.sources.text import load_csv_table, read_code_list, read_delimited

TYPED = ("event_log", "mortality")
RECORDS = ("med_orders", "lab_results", "encounters", "encounter_dx")
#: Holds the line of a row whose fields can't be told apart or read.
LINE = "malformed_line"


def _first(**reasons: Column) -> Column:
    """The name of the first condition that holds, else ``ok``."""
    return F.coalesce(*[F.when(holds, F.lit(name)) for name, holds in reasons.items()], F.lit("ok"))


def _no_time(column: str) -> Column:
    return parse_iso_timestamp(column).isNull()


def _found(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``found``: whether the row's encounter is among ``ids``."""
    known = ids.select("encounter_id").where("encounter_id is not null").distinct().withColumn("found", F.lit(True))
    return df.join(known, "encounter_id", "left")


def _judge_lists(spark: SparkSession, files_dir: str, records: DataFrame) -> DataFrame:
    """Every line of the allow-lists; a code that no record of its domain holds is unknown."""
    held = records.select("domain", F.lower("code").alias("code")).distinct()
    judged = []
    for domain, name in FILTER_LISTS.items():
        path = f"{files_dir}/code_filters/{name}"
        known = read_code_list(spark, path).join(held.where(F.col("domain") == domain), "code", "left_semi")
        lines = spark.read.text(path).select(F.lit(name).alias("list_name"), F.col("value").alias("entry"))
        judged.append(lines.join(known, F.lower("entry") == F.col("code"), "left").select(
            "list_name", "entry", _first(unknown=F.col("code").isNull()).alias("status")))
    return reduce(DataFrame.unionByName, judged)


def judge_files(spark: SparkSession, files_dir: str) -> dict[str, DataFrame]:
    """The rows of each source as delivered, with their ``status``.

    Null and empty fields are the same.  Lines with a wrong number of fields, or
    with a date or number that can't be read in a typed source, are ``malformed``;
    they take no part in deciding about other rows.
    """
    files = {name: read_delimited(spark, f"{files_dir}/{name}", SCHEMAS[name], quoted=True, malformed=LINE) for name in TYPED}
    files |= {name: load_csv_table(spark, f"{files_dir}/{name}", f"delivered_{name}", malformed=LINE) for name in RECORDS}
    usable = {name: df.where(F.col(LINE).isNull()).drop(LINE) for name, df in files.items()}
    malformed, number = F.col(LINE).isNotNull(), parse_number("numeric_result")
    coded = usable["encounter_dx"].where("code is not null")
    judged = {
        "event_log": files["event_log"].withColumn("status", _first(
            malformed=malformed, no_time=F.col("event_time").isNull(), no_value=F.col("value").isNull() | F.isnan("value"))),
        "mortality": files["mortality"].withColumn("status", _first(malformed=malformed, no_label=F.col("label").isNull())),
        "med_orders": files["med_orders"].withColumn("status", _first(malformed=malformed, no_time=_no_time("order_date"))),
        "lab_results": files["lab_results"].withColumn("status", _first(
            malformed=malformed, no_result=F.col("numeric_result").isNull(), bad_result=number.isNull() | F.isnan(number),
            no_time=_no_time("date_resulted"))),
        "encounters": _found(files["encounters"], coded).withColumn("status", _first(
            malformed=malformed, no_diagnosis=F.col("found").isNull(), no_time=_no_time("encounter_datetime"))).drop("found"),
        "encounter_dx": _found(files["encounter_dx"], usable["encounters"]).withColumn("status", _first(
            malformed=malformed, no_code=F.col("code").isNull(), no_encounter=F.col("found").isNull())).drop("found"),
    }
    return judged | {"code_filters": _judge_lists(spark, files_dir, R.clinical_records(*[usable[name] for name in RECORDS]))}


def intake_files(spark: SparkSession, files_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine unusable rows and return ``source, status, row_count`` of the delivery in ``files_dir``.

    The quarantine lies under ``out_dir`` as Parquet, partitioned by source and
    status; ``row`` holds the delivered fields as JSON.
    """
    judged = [df.select(F.lit(name).alias("source"), "status", F.to_json(F.struct(*[c for c in df.columns if c != "status"])).alias("row"))
              for name, df in judge_files(spark, files_dir).items()]
    rows = reduce(DataFrame.unionByName, judged)
    rows.where("status <> 'ok'").write.mode("overwrite").partitionBy("source", "status").parquet(
        f"{out_dir or output_dir(spark, 'intake')}/quarantine")
    return rows.groupBy("source", "status").agg(F.count("*").alias("row_count"))
