"""Define data quality checks and run them against stored models."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from pegledger.operators.checks import null_rows, find_duplicate_keys, repeated_values
from pegledger.plans.warehouse import Warehouse
from pegledger.session import run_in_parallel


@dataclass(frozen=True)
class Check:
    """A data quality constraint on one or more columns of a model."""

    kind: Literal["not_null", "unique", "unique_combination"]
    columns: tuple[str, ...]

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rows with nulls, duplicate values or duplicate keys, depending on `kind`."""
        if self.kind == "unique_combination":
            return find_duplicate_keys(df, self.columns)
        (column,) = self.columns
        return {"not_null": null_rows, "unique": repeated_values}[self.kind](df, column)


@dataclass(frozen=True)
class CheckResult:
    """The result of a check. A check that could not run has only an `error` and counts as failed."""

    model: str
    check: Check
    rows_checked: int | None = None
    violations: int | None = None
    violating_rows: DataFrame | None = None
    error: Exception | None = None

    @property
    def passed(self) -> bool:
        """Whether the check ran and found no violations."""
        return self.violations == 0

    def __str__(self) -> str:
        detail = (
            self.error or f"{self.violations} violations in {self.rows_checked} rows"
        )
        return (
            f"{self.model} {self.check.kind}({', '.join(self.check.columns)}): {detail}"
        )


class ChecksFailedError(RuntimeError):
    """Raised when any check fails. `outcomes` holds all results, with their violating rows."""

    def __init__(self, results: Sequence[CheckResult]):
        super().__init__(
            "; ".join(str(result) for result in results if not result.passed)
        )
        self.outcomes = results


def run_checks(
    warehouse: Warehouse, checks: Iterable[tuple[str, Check]]
) -> list[CheckResult]:
    """Run each check against its stored model, even if other checks fail. Nothing is written."""

    def run_check(model_check: tuple[str, Check]) -> CheckResult:
        model, check = model_check
        try:
            df = warehouse.read(model)
            violating_rows = check.violations(df)
            flagged = df.select(lit(False).alias("bad")).union(
                violating_rows.select(lit(True))
            )
            counts = flagged.agg(count_if(~col("bad")), count_if("bad")).first()
        except Exception as error:
            return CheckResult(model, check, error=error)
        return CheckResult(model, check, *counts, violating_rows)

    return run_in_parallel(warehouse.spark, run_check, checks)


def require_checks_passed(results: Sequence[CheckResult]) -> Sequence[CheckResult]:
    """Return the results if all checks passed, otherwise raise `ChecksFailedError`."""
    if not all(result.passed for result in results):
        raise ChecksFailedError(results)
    return results


def build_check_report(
    spark: SparkSession, results: Iterable[CheckResult]
) -> DataFrame:
    """Build a report with one row per check result."""
    return spark.createDataFrame(
        [
            (r.model, r.check.kind, r.rows_checked, r.violations, r.passed)
            for r in results
        ],
        "model string, check_name string, rows_checked bigint, violations bigint, passed boolean",
    )
