"""Table operators: each takes and returns a ``DataFrame`` (or a fitted statistic)."""

from featurelake.operators.aggregates import as_of, first_seen, rollup_snapshots
from featurelake.operators.joins import ColumnClashError, enrich, join_holding
from featurelake.operators.quantiles import (
    EmptyColumnError,
    approximate_quantiles,
    exact_quantiles,
    quantiles,
)
from featurelake.operators.tables import (
    convert_columns,
    dedup,
    fill_defaults,
    latest_versions,
    melt,
    select_features,
    zero_fill,
)
from featurelake.operators.vocabulary import (
    VOCABULARY_SCHEMA,
    fit_vocabulary,
    index_categories,
    nominal_metadata,
    vocabulary_labels,
    vocabulary_sizes,
)

__all__ = [
    "ColumnClashError", "EmptyColumnError", "VOCABULARY_SCHEMA", "approximate_quantiles",
    "as_of", "convert_columns", "dedup", "enrich", "exact_quantiles", "fill_defaults",
    "first_seen", "fit_vocabulary", "index_categories", "join_holding", "latest_versions", "melt",
    "quantiles", "nominal_metadata", "rollup_snapshots", "select_features", "vocabulary_labels",
    "vocabulary_sizes", "zero_fill",
]
