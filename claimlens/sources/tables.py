"""Reading the warehouse tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimlens import schemas
from claimlens.session import expect_compressed_files


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with the table's declared schema.

    Declaring the schema keeps codes as text and money as decimals whatever a
    writer inferred, and spares Spark a schema-merge pass over the footers.
    Filters and column selections applied later reach the Parquet scan.
    """
    expect_compressed_files(spark)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = schemas.TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


class ClaimTables:
    """The source tables of one warehouse folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def claim_line(self) -> DataFrame:
        return self.table("claim_line")

    @cached_property
    def claim_dx(self) -> DataFrame:
        return self.table("claim_dx")

    @cached_property
    def cost_claim(self) -> DataFrame:
        return self.table("cost_claim")

    @cached_property
    def enrollment(self) -> DataFrame:
        return self.table("enrollment")

    @cached_property
    def county_month(self) -> DataFrame:
        return self.table("county_month")

    @cached_property
    def member_span(self) -> DataFrame:
        return self.table("member_span")

    @cached_property
    def member_condition(self) -> DataFrame:
        return self.table("member_condition")

    @cached_property
    def member_cost(self) -> DataFrame:
        return self.table("member_cost")

    @cached_property
    def cost_run(self) -> DataFrame:
        return self.table("cost_run")

    @cached_property
    def condition_ref(self) -> DataFrame:
        return self.table("condition_ref")

    @cached_property
    def provider_npi(self) -> DataFrame:
        return self.table("provider_npi")

    @cached_property
    def provider_class(self) -> DataFrame:
        return self.table("provider_class")
