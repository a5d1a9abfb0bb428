"""Convert between feature columns and MLlib vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VECTOR_COLUMN = "features"


def assemble_vector(
    df: DataFrame, features: Sequence[str], allow_missing: bool = False
) -> DataFrame:
    """Replace the feature columns with a vector column. Missing values raise, or become NaN if ``allow_missing``."""
    assembler = VectorAssembler(
        inputCols=list(features),
        outputCol=VECTOR_COLUMN,
        handleInvalid="keep" if allow_missing else "error",
    )
    return assembler.transform(df).drop(*features)


def disassemble_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the dense or sparse vector column with one column per feature."""
    values = F.col(VECTOR_COLUMN)
    return (
        df.withColumn(VECTOR_COLUMN, vector_to_array(values))
        .withColumns(
            {name: F.get(values, index) for index, name in enumerate(features)}
        )
        .drop(VECTOR_COLUMN)
    )
