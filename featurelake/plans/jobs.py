"""The stored layers of the feature store and the jobs that write them.

Each stage reads the previous layer from storage and replaces its own
layer completely, so any stage can be rerun on its own and a rerun never
appends. ``refresh`` runs all of them in one Spark application.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.operators.vocabulary import (
    VOCABULARY_SCHEMA,
    nominal_metadata,
    vocabulary_labels,
)
from featurelake.plans.lending import (
    DATE,
    GoldModel,
    as_declared,
    build_silver,
    fit_gold_model,
    gold_features,
)
from featurelake.sources.io import (
    read_csv,
    read_partitioned,
    read_table,
    write_partitioned,
    write_table,
)
from featurelake.sources.schemas import GOLD_SCHEMA, SOURCE_SCHEMAS
from featurelake.sources.settings import wide_table_settings

SOURCES = ("clickstream", "attributes", "financials", "loan_daily")


@dataclass(frozen=True)
class Layout:
    """Paths of every layer under one root folder."""

    root: str

    def bronze(self, source: str) -> str:
        return f"{self.root}/bronze/{source}"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/feature_store"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold/feature_store"

    @property
    def model(self) -> str:
        return f"{self.root}/gold/model"


def ingest_raw(spark: SparkSession, csv_path: str, output_path: str,
               schema=None, multi_line: bool = False, as_text: bool = False) -> None:
    """Land one CSV export as a bronze Parquet table, adding and changing nothing.

    With a declared ``schema``, or ``as_text``, the CSV is read once; the write
    replaces any earlier bronze table.
    """
    write_table(read_csv(spark, csv_path, schema, multi_line, as_text), output_path)


def clean_and_join(spark: SparkSession, bronze_paths: Mapping[str, str],
                   silver_path: str) -> None:
    """Build the silver table from the four bronze tables and replace it."""
    raw = {name: as_declared(read_table(spark, bronze_paths[name]), SOURCE_SCHEMAS[name])
           for name in SOURCES}
    with wide_table_settings(spark):
        write_table(build_silver(raw), silver_path)


def build_gold(spark: SparkSession, silver_path: str, gold_path: str,
               exact: bool = False, fit_before: str | None = None,
               model: GoldModel | None = None, point_in_time: bool = False) -> GoldModel:
    """Fit statistics on silver and write gold, partitioned by snapshot date.

    Three jobs touch silver: the quantiles, the vocabularies and the write.
    ``fit_before`` (a ``yyyy-MM-dd`` date) fits on earlier snapshots only;
    a given ``model`` is applied without fitting anything. ``point_in_time``
    keeps first-loan dates after a snapshot out of its features.
    """
    silver = read_table(spark, silver_path)
    with wide_table_settings(spark):
        if model is None:
            fit_rows = None
            if fit_before is not None:
                fit_rows = silver.where(F.col(DATE) < F.lit(fit_before).cast("date"))
            model = fit_gold_model(silver, exact=exact, fit_rows=fit_rows)
        write_partitioned(gold_features(silver, model, point_in_time), gold_path, DATE)
    return model


def read_gold(spark: SparkSession, gold_path: str, where: Column | None = None,
              labels: Mapping[str, list[str]] | None = None) -> DataFrame:
    """Read gold back in gold column order; a date predicate prunes partitions.

    With a model's ``labels`` the index columns carry their nominal ML
    metadata again, as written.
    """
    gold = read_partitioned(spark, gold_path, GOLD_SCHEMA, where)
    if labels is None:
        return gold
    return gold.withColumns({
        f"{col}_idx": F.col(f"{col}_idx").alias(f"{col}_idx",
                                                metadata=nominal_metadata(f"{col}_idx", vals))
        for col, vals in labels.items()})


def save_model(model: GoldModel, path: str) -> None:
    """Store the fitted statistics and vocabularies so later runs can reuse them."""
    spark = model.vocabulary.sparkSession
    write_table(model.vocabulary, f"{path}/vocabulary")
    stats = {**model.statistics_row(), "sizes": json.dumps(model.sizes)}
    write_table(spark.createDataFrame([stats]), f"{path}/statistics")


def load_model(spark: SparkSession, path: str) -> GoldModel:
    """Load a model written by ``save_model``."""
    row = read_table(spark, f"{path}/statistics").first()
    vocabulary = spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary")
    sizes = {k: int(v) for k, v in json.loads(row["sizes"]).items()}
    return GoldModel(
        age_median=row["age_median"],
        utilization_p90=row["utilization_p90"],
        history_cuts=(row["history_q25"], row["history_q50"], row["history_q75"]),
        vocabulary=vocabulary,
        sizes=sizes,
        labels=vocabulary_labels(vocabulary, sizes),
    )


def ingest_all(spark: SparkSession, csv_paths: Mapping[str, str], layout: Layout,
               multi_line: bool = False, as_text: bool = False) -> None:
    """Land the four exports concurrently.

    The ingests share nothing, so their Spark jobs are submitted from
    separate threads and the scheduler interleaves their tasks; an export
    too small to fill the cluster no longer leaves it idle. The first
    failure is raised after all four have finished.
    """
    with ThreadPoolExecutor(max_workers=len(SOURCES)) as pool:
        futures = [pool.submit(ingest_raw, spark, csv_paths[name], layout.bronze(name),
                               None if as_text else SOURCE_SCHEMAS[name], multi_line, as_text)
                   for name in SOURCES]
    for future in futures:
        future.result()


def refresh(spark: SparkSession, csv_paths: Mapping[str, str], output_root: str,
            exact: bool = False, multi_line: bool = False, as_text: bool = False) -> DataFrame:
    """Full refresh: four CSV exports to bronze, silver and gold under ``output_root``.

    Every layer is stored before the next starts and fully replaced, so a
    run that stopped part-way is repaired by running again: nothing of it
    survives as extra rows, partitions or files. ``as_text`` accepts exports
    whose headers changed or whose numeric columns hold other text, and
    ``multi_line`` values that span lines. Returns gold as read back.
    """
    layout = Layout(output_root)
    ingest_all(spark, csv_paths, layout, multi_line, as_text)
    clean_and_join(spark, {n: layout.bronze(n) for n in SOURCES}, layout.silver)
    model = build_gold(spark, layout.silver, layout.gold, exact=exact)
    save_model(model, layout.model)
    return read_gold(spark, layout.gold, labels=model.labels)
