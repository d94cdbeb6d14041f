"""Shared first steps of every segmentation job: scan, validate, learn vocabularies, build features."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ticketlens.operators.cleaning import CheckedLines, check_lines, clean_view, item_names, quarantine_view
from ticketlens.operators.features import add_vectors, store_position, ticket_rows
from ticketlens.operators.vectors import Layout, distinct_vectors
from ticketlens.operators.vocabulary import FeatureSpace, item_vocabulary_list, store_vocabulary_list
from ticketlens.session import persist, scratch_path
from ticketlens.sources.tables import (read_menu_items, read_store_sites, read_ticket_lines,
                                       read_ticket_waits)

START_ORDER = ["ticket_id", "order_timestamp", "location"]


@dataclass
class Prepared:
    """Tables of one folder and the frames derived from them, built lazily."""

    spark: SparkSession
    folder: str

    @cached_property
    def lines(self) -> DataFrame:
        return read_ticket_lines(self.spark, self.folder)

    @cached_property
    def menu(self) -> DataFrame:
        return read_menu_items(self.spark, self.folder)

    @cached_property
    def sites(self) -> DataFrame:
        return read_store_sites(self.spark, self.folder)

    @cached_property
    def waits(self) -> DataFrame:
        return read_ticket_waits(self.spark, self.folder)

    @cached_property
    def names(self) -> DataFrame | None:
        return item_names(self.lines)

    @cached_property
    def checked(self) -> CheckedLines:
        return check_lines(self.lines, self.menu, self.sites, known=self.names)

    @cached_property
    def clean(self) -> DataFrame:
        return persist(self.checked.clean)

    @cached_property
    def delivered(self) -> DataFrame:
        """The clean lines with their redelivered copies, for steps that ask only which values there are."""
        return check_lines(self.lines, self.menu, self.sites, deduplicate=False, known=self.names).clean

    @cached_property
    def space(self) -> FeatureSpace:
        return FeatureSpace(tuple(item_vocabulary_list(self.menu)),
                            tuple(store_vocabulary_list(self.delivered)))

    @cached_property
    def features(self) -> DataFrame:
        """Feature rows, persisted: several steps scan them.

        Kept are the item counts, the hour and ``hot``, the position of the
        store's flag. The flags and the whole vector are built from these where a
        step asks for them, so a kept row does not grow with the number of stores.
        """
        # Lines are read once here, so they are not kept beside the rows made from them.
        rows = ticket_rows(self.__dict__.get("clean", self.checked.clean), self.space.items)
        compact = persist(rows.withColumn("hot", store_position("location", self.space.stores)))
        return add_vectors(compact, self.space.stores)

    @cached_property
    def vectors(self) -> DataFrame:
        """The different feature vectors with their number of rows, persisted: what iterative fits scan.

        ``first`` is the first row of each vector in ``START_ORDER``.
        """
        return persist(distinct_vectors(self.features, self.row_layout, START_ORDER)[0])

    @property
    def row_layout(self) -> Layout:
        """How to read the feature vector of a row of ``features``."""
        return Layout(("counts", "hour"), "hot", len(self.space.stores))

    @property
    def layout(self) -> Layout:
        """How to read ``vectors``."""
        return replace(self.row_layout, weight="rows")

    def write_checked(self, out: str) -> tuple[DataFrame, DataFrame]:
        """Write the checked lines once, partitioned by status, and read both parts back.

        ``<out>/checked_lines/status=clean`` is the clean line table and
        ``status=quarantine`` the quarantine; one job validates every line
        once for both.  Later steps of this folder read the written clean
        lines, so the validation is not recomputed.
        """
        path = f"{out}/checked_lines"
        self.checked.table.write.mode("errorifexists").partitionBy("status").parquet(path)
        return self.read_checked(path)

    def read_checked(self, path: str) -> tuple[DataFrame, DataFrame]:
        """The clean lines and the quarantine written at ``path``; later steps start from these clean lines."""
        table = self.spark.read.schema(self.checked.table.schema).parquet(path)
        clean, quarantine = clean_view(table), quarantine_view(table)
        self.__dict__["clean"] = self.__dict__["delivered"] = clean
        return clean, quarantine


def prepare(spark: SparkSession, folder: str) -> Prepared:
    return Prepared(spark, folder)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def job_output(spark: SparkSession, name: str, output_dir: str | None) -> str:
    """Folder for a job's written tables: the caller's, or a fresh one under the checkpoint root."""
    if output_dir:
        return output_dir.rstrip("/")
    return scratch_path(spark, name)
