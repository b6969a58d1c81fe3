"""Declarative data quality tests: not null, unique, accepted values and relationships."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from martwright.operators.rows import union_all
from martwright.operators.skew import salted_join
from martwright.sinks.catalog import quote_identifiers
from martwright.workspace import run_concurrently

_RULE_KINDS = ("not_null", "unique", "accepted_values", "relationship")


@dataclass(frozen=True)
class ColumnRule:
    """A validation rule for one column. Nulls fail ``not_null`` and pass all other kinds.

    ``unique`` fails every row with a duplicated value, ``accepted_values`` fails values not in
    ``values``, and ``relationship`` fails values missing from ``parent``, a (table, column) pair.
    """

    kind: str
    table: str
    column: str
    values: Sequence = ()
    parent: Sequence[str] = ()

    def __post_init__(self):
        if self.kind not in _RULE_KINDS:
            raise ValueError(f"{self.kind!r} is none of {', '.join(_RULE_KINDS)}")
        if (self.kind == "relationship") != (len(self.parent) == 2):
            raise ValueError(
                "a relationship, and no other test, names a parent table and column"
            )

    @property
    def name(self) -> str:
        return quote(f"{self.kind}-{self.table}-{self.column}", safe="")

    def failing_rows(self, read_table: Callable[[str], DataFrame]) -> DataFrame:
        df = read_table(self.table)
        value = col(quote_identifiers(self.column))
        if self.kind == "not_null":
            return df.where(value.isNull())
        non_null = df.where(value.isNotNull())
        if self.kind == "accepted_values":
            return non_null.where(~value.isin(list(self.values)))

        keyed = non_null.withColumn("_value", value)
        if self.kind == "unique":
            duplicate_keys = keyed.groupBy("_value").count().where("count > 1")
            return salted_join(keyed, duplicate_keys, ["_value"], "left_semi").drop(
                "_value"
            )
        table, column = self.parent
        parent_keys = (
            read_table(table)
            .select(col(quote_identifiers(column)).alias("_value"))
            .distinct()
        )
        return salted_join(keyed, parent_keys, ["_value"], "left_anti").drop("_value")


def check_rules(
    spark: SparkSession,
    rules: Sequence[ColumnRule],
    read_table: Callable[[str], DataFrame],
    failures_path: str,
) -> DataFrame:
    """Evaluate all rules and return the checked and failed row counts for each.

    Each rule overwrites its own directory under ``failures_path`` with its failing rows.
    """
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError("declare at least one test, and each kind once per column")

    def check_rule(rule: ColumnRule) -> DataFrame:
        failures = rule.failing_rows(read_table)
        output_path = f"{failures_path}/{rule.name}"
        failures.write.mode("overwrite").parquet(output_path)
        saved_failures = spark.read.schema(failures.schema).parquet(output_path)
        checked = read_table(rule.table).selectExpr("false AS failed")
        failure_flags = checked.union(saved_failures.selectExpr("true"))
        return failure_flags.select(
            lit(rule.table).alias("table_name"),
            lit(rule.column).alias("column_name"),
            lit(rule.kind).alias("test_kind"),
            count_if(~col("failed")).alias("checked_rows"),
            count_if("failed").alias("failed_rows"),
        )

    reports = run_concurrently(spark, *(partial(check_rule, rule) for rule in rules))
    return union_all(*reports).withColumn("passed", col("failed_rows") == 0)
