"""Feature encoding.

Categorical columns are indexed by ``StringIndexer`` (count descending, ties by value), fitted in
one distributed pass. Each column then becomes k-1 indicator values: index i (0..k-2) sets
indicator i, while the last level and any value unseen at fit time encode as all zeros. The
indicators are built with a higher-order function over the index, so the expression stays the
same size whatever k is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_levels(df: DataFrame, columns: Sequence[str]) -> StringIndexerModel:
    """Index the distinct values of each column, most frequent first (ties by value)."""
    return StringIndexer(inputCols=list(columns), outputCols=[f"_idx_{c}" for c in columns],
                         stringOrderType="frequencyDesc", handleInvalid="keep").fit(df)


def indicator_block(index: Column, levels: int) -> Column:
    """k-1 indicators (as doubles) of an index in 0..k-1; any other index gives all zeros."""
    if levels <= 1:
        return F.array().cast("array<double>")
    return F.transform(F.sequence(F.lit(0), F.lit(levels - 2)),
                       lambda i: F.when(index == i, F.lit(1.0)).otherwise(F.lit(0.0)))


def with_indicator_features(df: DataFrame, indexer: StringIndexerModel, categorical: Sequence[str],
                            numeric: Sequence[str], out: str = "raw_features") -> DataFrame:
    """Append ``out``: the indicator blocks of ``categorical`` then ``numeric`` as doubles."""
    indexed = indexer.transform(df)
    blocks = [indicator_block(F.col(f"_idx_{c}").cast("int"), len(labels))
              for c, labels in zip(categorical, indexer.labelsArray)]
    numbers = F.array(*[F.col(c).cast("double") for c in numeric]) if numeric else \
        F.array().cast("array<double>")
    features = F.concat(*blocks, numbers) if blocks else numbers
    return indexed.withColumn(out, features).drop(*[f"_idx_{c}" for c in categorical])


def as_vector(df: DataFrame, array_col: str, out: str = "features") -> DataFrame:
    """Turn an array<double> column into the ML vector type."""
    return df.withColumn(out, array_to_vector(F.col(array_col)))


def assemble(df: DataFrame, columns: Sequence[str], out: str = "features",
             handle_invalid: str = "error") -> DataFrame:
    """Pack numeric columns into one vector, in order (``VectorAssembler``)."""
    return VectorAssembler(inputCols=list(columns), outputCol=out,
                           handleInvalid=handle_invalid).transform(df)


def index_labels(train: DataFrame, column: str, out: str = "label",
                 handle_invalid: str = "skip") -> StringIndexerModel:
    """Fit a label index on training rows: most frequent label 0, ties alphabetical."""
    return StringIndexer(inputCol=column, outputCol=out, stringOrderType="frequencyDesc",
                         handleInvalid=handle_invalid).fit(train)
