"""Profile validation against the assessment form's limits and the categories present in the panel."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, array_join, col, lit, size, when

from tenurekit.functions.common import unpivot_columns
from tenurekit.operators.joins import fits_broadcast, lookup_joins
from tenurekit.runtime import stage
from tenurekit.sources.outputs import OutputFolder
from tenurekit.sources.tables import PROFILE_FIELDS
from tenurekit.spec import PANEL

# The inclusive limits, the defaults and the fixed choices of the assessment form.
FORM_LIMITS = {
    "age": (18, 70),
    "length_of_service": (0, 30),
    "status_year": (2006, 2026),
}
FORM_DEFAULTS = {"age": 35, "length_of_service": 5, "status_year": 2015}
GENDERS = ("Female", "Male")


@dataclass(frozen=True)
class FormOptions:
    """The panel's categorical values as (field, value, department); department is set only for job titles."""

    entries: DataFrame
    small: bool

    @classmethod
    def of(cls, panel: DataFrame, output: OutputFolder | None = None) -> FormOptions:
        """Build the options in one scan of the panel. Long-running jobs persist them in their own `output`."""
        values = panel.select(
            unpivot_columns(PANEL.categorical, "field", "value", "string"),
            "department_name",
        )
        department = when(col("field") == "job_title", col("department_name")).alias(
            "department"
        )
        entries = (
            values.select("field", "value", department)
            .dropna(subset=["value"])
            .distinct()
        )
        entries = (
            output.write_table("pick_lists", entries)
            if output
            else stage(entries, "pick-lists")
        )
        return cls(entries, fits_broadcast(entries))

    def mark(self, profiles: DataFrame) -> DataFrame:
        """Add `_known_<field>` for each categorical field and `_title_fits`: true on a lookup match, else null."""
        lookups = []
        for field in PANEL.categorical:
            value = col("value").try_cast(profiles.schema[field].dataType).alias(field)
            field_entries = self.entries.filter(col("field") == field)
            known_values = field_entries.select(
                value, lit(True).alias(f"_known_{field}")
            )
            if field == "job_title":
                title_departments = field_entries.select(
                    value, col("department").alias("department_name")
                )
                lookups.append(
                    (
                        title_departments.withColumn("_title_fits", lit(True)),
                        title_departments.columns,
                    )
                )
                known_values = known_values.distinct()
            lookups.append((known_values, [field]))
        return lookup_joins(profiles, lookups, self.small)


def validate_profiles(profiles: DataFrame, options: FormOptions) -> DataFrame:
    """Add `valid`, `n_violations` and `violations` (the invalid fields, in form order). Nulls are invalid.

    A job title must exist in the profile's department; if the department is unknown, any known title is accepted.
    """
    checks = {field: col(f"_known_{field}") for field in PANEL.categorical}
    checks |= {
        field: col(field).between(*limits) for field, limits in FORM_LIMITS.items()
    }
    checks["gender_full"] = col("gender_full").isin(*GENDERS)
    checks["job_title"] = when(checks["department_name"], col("_title_fits")).otherwise(
        checks["job_title"]
    )
    failures = array(
        *[when(checks[field], None).otherwise(field) for field in PROFILE_FIELDS]
    )
    return (
        options.mark(profiles)
        .withColumn("_failed", array_compact(failures))
        .select(
            *profiles.columns,
            (size("_failed") == 0).alias("valid"),
            size("_failed").alias("n_violations"),
            array_join("_failed", ",").alias("violations"),
        )
    )
