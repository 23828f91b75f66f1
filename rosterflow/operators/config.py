"""Static job configuration: lookup by exact name and pre-run validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class UnknownJob(KeyError):
    """No configuration row carries exactly this job name."""


class MisconfiguredJob(ValueError):
    """The job's configuration lacks a setting the job needs."""


@dataclass(frozen=True)
class JobSettings:
    job_name: str
    input_path: str | None
    output_path: str
    steps_per_floor: int | None
    sheet_name: str | None
    output_format: str


def job_settings(config: DataFrame, job_name: str) -> JobSettings:
    """The configuration row of ``job_name``, matched exactly (case and spaces count).

    Only that one row reaches the driver.
    """
    rows = config.where(F.col("job_name") == F.lit(job_name)).limit(2).collect()
    if not rows:
        raise UnknownJob(f"no configuration for job {job_name!r}")
    if len(rows) > 1:
        raise MisconfiguredJob(f"job {job_name!r} is configured more than once")
    r = rows[0].asDict()
    return JobSettings(**{k: r.get(k) for k in JobSettings.__dataclass_fields__})


def require_factor(settings: JobSettings) -> int:
    """The job's steps per floor; a NULL factor fails the run."""
    if settings.steps_per_floor is None:
        raise MisconfiguredJob(f"job {settings.job_name!r} has no steps_per_floor")
    return int(settings.steps_per_floor)


def job_config_check(config: DataFrame) -> DataFrame:
    """One row per ``(job_name, issue)`` that would fail a run or destroy its input.

    Issues: ``missing_factor`` (no steps_per_floor and no sheet_name),
    ``missing_input``, ``input_is_output`` (exact equality),
    ``name_not_trimmed`` (leading or trailing white space) and
    ``name_clash`` (another name equal after trimming and lower-casing).
    Jobs without issues do not appear.
    """
    norm = F.lower(F.regexp_replace(F.col("job_name"), r"^\s+|\s+$", ""))
    # spellings per normalised name: a partial aggregate joined back, so no
    # name's rows are ever gathered into one window partition
    spellings = (config.groupBy(norm.alias("_norm"))
                 .agg(F.count_distinct("job_name").alias("_spellings")))
    spelled = config.withColumn("_norm", norm).join(spellings, "_norm")
    clash = F.col("_spellings") > 1
    issues = F.array(
        F.when(F.col("steps_per_floor").isNull() & F.col("sheet_name").isNull(), F.lit("missing_factor")),
        F.when(F.col("input_path").isNull(), F.lit("missing_input")),
        F.when(F.col("input_path") == F.col("output_path"), F.lit("input_is_output")),
        F.when(F.col("job_name").rlike(r"^\s|\s$"), F.lit("name_not_trimmed")),
        F.when(clash, F.lit("name_clash")),
    )
    return (spelled.select("job_name", F.explode(issues).alias("issue"))
            .where(F.col("issue").isNotNull()))
