"""Data checks behind the studies: input validation and keys that multiply results.

Repeated enrollment months inflate member months and repeat study rows;
repeated lookup keys double amounts or rows in reports; claim lines without a
member or with a shared line id cannot be attributed. These jobs find such rows
so they can be fixed at the source or quarantined before a study runs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from claimlens.operators.aggregates import repeated_keys
from claimlens.operators.joins import join_back, likely_in
from claimlens.schemas import CLAIM_LINE
from claimlens.sources.sinks import replace_table, table_path

log = logging.getLogger("claimlens")


def enrollment_duplicate_months(enrollment: DataFrame) -> DataFrame:
    """Member-months held by more than one row: ``n`` rows, ``n_variants`` distinct rows.

    Repeated months are found from the key columns alone, so few other rows are shuffled whole to be compared.
    """
    month = ["mbr_id", "calendar_date"]
    repeated = enrollment.groupBy(*month).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return repeated_keys(likely_in(enrollment, repeated, month), month).select(*month, "n", "n_variants")


def lookup_key_conflicts(lookups: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Lookup keys held by more than one row, for every ``{name: (table, key columns)}``.

    ``key_value`` is the key's text with parts joined by '|'; ``n_distinct``
    counts distinct full rows under the key (1 means exact repeats).
    """
    parts = []
    for name, (table, keys) in lookups.items():
        found = repeated_keys(table, keys)
        parts.append(
            found.select(
                F.lit(name).alias("lookup"),
                F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
                F.col("n"),
                F.col("n_variants").alias("n_distinct"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


@dataclass
class ValidationResult:
    validated: DataFrame
    quarantine: DataFrame
    good_rows: int
    bad_rows: int


def repeated_line_ids(lines: DataFrame) -> DataFrame:
    """Line ids held by more than one row, with their row counts (``n_rows``).

    Only the id column is shuffled, and the counts combine on the map side.
    """
    return (
        lines.where(F.col("claim_trans_id").isNotNull())
        .groupBy("claim_trans_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def claim_line_checks(lines: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Lines with a ``bad`` flag: no member, no line id, or a line id held by several rows.

    ``repeated`` is the saved set of repeated ids (``repeated_line_ids``). Spark
    knows a saved set's real size and broadcasts it when it is small; otherwise
    the counts are joined back on the id so that a hot id can still be split.
    """
    if repeated is None:
        repeated = repeated_line_ids(lines)
    joined = join_back(lines, repeated, "claim_trans_id", "left")
    bad = (
        F.col("mbr_id").isNull()
        | F.col("claim_trans_id").isNull()
        | F.col("n_rows").isNotNull()
    )
    return joined.select(*lines.columns, bad.alias("bad"))


def validate_claim_lines(spark: SparkSession, path: str, out_root: str) -> ValidationResult:
    """Read claim line files with the declared schema and split them into good and quarantined rows.

    Both tables are written in one pass as the two partitions of one table
    (``status=good`` and ``status=bad``), replacing an earlier run. Repeated
    line ids are found first from the id column alone and saved as
    ``claim_line_repeated_ids``, so Spark can plan the join from their real size.
    The counts come from the written table, so good + bad always equals the
    input; they are saved as the one-row table ``claim_line_counts`` and logged.
    """
    lines = spark.read.schema(CLAIM_LINE).parquet(path)
    repeated = replace_table(repeated_line_ids(lines), table_path(out_root, "claim_line_repeated_ids"))
    checked = claim_line_checks(lines, repeated).select(
        *CLAIM_LINE.fieldNames(),
        F.when(F.col("bad"), F.lit("bad")).otherwise(F.lit("good")).alias("status"),
    )
    target = table_path(out_root, "claim_line_checked")
    checked.write.mode("overwrite").partitionBy("status").parquet(target)
    with_status = StructType([*CLAIM_LINE.fields, StructField("status", StringType())])
    saved = spark.read.schema(with_status).parquet(target)
    counts = replace_table(
        saved.agg(
            F.count(F.when(F.col("status") == "good", 1)).alias("good_rows"),
            F.count(F.when(F.col("status") == "bad", 1)).alias("bad_rows"),
            F.count(F.lit(1)).alias("input_rows"),
        ),
        table_path(out_root, "claim_line_counts"),
    ).first()
    log.info(
        "claim line validation: %d good, %d quarantined of %d rows",
        counts["good_rows"],
        counts["bad_rows"],
        counts["input_rows"],
    )
    columns = CLAIM_LINE.fieldNames()
    return ValidationResult(
        validated=saved.where(F.col("status") == "good").select(*columns),
        quarantine=saved.where(F.col("status") == "bad").select(*columns),
        good_rows=int(counts["good_rows"]),
        bad_rows=int(counts["bad_rows"]),
    )
