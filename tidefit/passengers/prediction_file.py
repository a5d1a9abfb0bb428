"""Export predictions as a two-column CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidefit.functions.scores import is_binary_label
from tidefit.operators.splits import require_each_key_once
from tidefit.passengers.tables import KEY, LABEL, PREDICTION_HEADER
from tidefit.sources.csv_files import publish_csv
from tidefit.sources.storage import Location


def publish_predictions(
    predictions_df: DataFrame, passengers_df: DataFrame, output: Location
) -> DataFrame:
    """Write ``(passenger_id, survived)`` to CSV and return the data read back from the file.

    The previous file is replaced only if every passenger appears exactly once, with a class of 0 or 1.
    """
    label_error = F.raise_error(
        F.format_string("passenger %d has no class of 0 or 1", KEY)
    )
    return publish_csv(
        predictions_df.select(
            KEY,
            F.when(is_binary_label(F.col(LABEL)), F.col(LABEL))
            .otherwise(label_error)
            .alias(LABEL),
        ),
        output,
        PREDICTION_HEADER,
        check=lambda written_df: require_each_key_once(passengers_df, written_df, KEY),
    )
