"""Lazy access to the raw tables and the loads derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from panelstats.plans import loads
from panelstats.sources import csv_lines
from panelstats.sources.tables import Sources


class Inputs:
    """Raw tables of one delivery folder and the lazily planned loads.

    Only lines are counted here, to size the tasks: each property is a DataFrame
    plan, built once per instance so that reports sharing a load share its plan.
    """

    def __init__(self, spark: SparkSession, source_dir: str, raw: Sources | None = None):
        self.spark = spark
        self.raw = raw or Sources(spark, source_dir)

    def replacing(self, **frames: DataFrame) -> "Inputs":
        """Fresh plans over the same raw tables, with some tables replaced."""
        return Inputs(self.spark, self.raw.source_dir, self.raw.replacing(**frames))

    @classmethod
    def from_lines(
        cls, spark: SparkSession, source_dir: str, school_lines: DataFrame | None = None, course_lines: DataFrame | None = None
    ) -> "Inputs":
        """Loads that start from the raw lines of CSV files; the other tables come from ``source_dir``."""
        inputs = cls(spark, source_dir)
        if school_lines is not None:
            inputs.school_lines = csv_lines.ingest_schools(school_lines)
        if course_lines is not None:
            inputs.course_winners = loads.course_winners_from_lines(
                csv_lines.ingest(course_lines), inputs.raw.release_files
            )
        return inputs

    @cached_property
    def states(self) -> DataFrame:
        return self.raw.state_codes

    @cached_property
    def school_lines(self) -> DataFrame:
        return loads.school_lines(self.raw.school_rows, self.raw.release_files)

    @cached_property
    def school_long(self) -> DataFrame:
        return loads.school_long(self.school_lines)

    @cached_property
    def school_candidates(self) -> DataFrame:
        return loads.school_candidates(self.school_long)

    @cached_property
    def school_winners(self) -> DataFrame:
        return loads.school_winners(self.school_candidates, lines=self.school_lines.count())

    @cached_property
    def school_years(self) -> DataFrame:
        return loads.school_years_from_winners(self.school_winners)

    @cached_property
    def course_graded(self) -> DataFrame:
        return loads.course_graded(self.raw.course_rows)

    @cached_property
    def course_typed(self) -> DataFrame:
        return loads.course_typed(self.course_graded)

    @cached_property
    def course_winners(self) -> DataFrame:
        return loads.course_winners(self.course_typed)

    @cached_property
    def course_years(self) -> DataFrame:
        return loads.course_years_from_winners(self.course_winners)

    @cached_property
    def places(self) -> DataFrame:
        return loads.places(self.school_winners, self.course_winners, self.states)
