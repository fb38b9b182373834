"""Empirical orthogonal functions (EOFs): the main spatial patterns of temperature variability.

Spark aggregates the archive to one mean anomaly per month and grid cell. The size of that matrix
depends on the number of months and cells (2,628 at five degrees), not the number of stations, so it
is decomposed in memory on the driver.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    floor,
    isnotnull,
    least,
    lit,
    radians,
    sqrt,
)

SMALLEST_SINGULAR_VALUE = 1e-6
_MONTHS_PER_BATCH = 2400


def variability_modes(
    anomalies: DataFrame, sites: DataFrame, modes: int = 3, degrees: int = 5
) -> DataFrame:
    """Compute each mode's `loading` per cell with data, and the `variance_share` it explains.

    `anomalies` holds the monthly anomalies of one element. Cells are weighted by the square root of
    their area, and missing months are treated as zero anomaly. Each mode's sign is chosen so that
    its largest absolute loading is positive.
    """
    cell_lat = least(floor(col("latitude") / degrees), lit(89 // degrees))
    cells = sites.select("station_id", cell_lat, floor(col("longitude") / degrees))
    weight = sqrt(cos(radians((col("cell_lat") + 0.5) * degrees)))
    entries = (
        anomalies.where(isnotnull("anomaly"))
        .join(cells.toDF("station_id", "cell_lat", "cell_lon"), "station_id")
        .groupBy("year", "month", "cell_lat", "cell_lon")
        .agg((avg("anomaly") * weight).alias("value"))
        .toArrow()
        .to_pandas()
    )
    unique_cells, col_index = np.unique(
        entries[["cell_lat", "cell_lon"]], axis=0, return_inverse=True
    )
    singular_values, right_vectors = _compute_svd(entries, col_index, len(unique_cells))

    num_modes = min(modes, int((singular_values > SMALLEST_SINGULAR_VALUE).sum()))
    loadings = [
        row * np.sign(row[np.abs(row).argmax()]) for row in right_vectors[:num_modes]
    ]
    variance_shares = singular_values[:num_modes] ** 2 / (singular_values**2).sum()
    table = {
        "mode": np.repeat(
            np.arange(1, num_modes + 1, dtype=np.int32), len(unique_cells)
        ),
        "cell_lat": np.tile(unique_cells[:, 0].astype(np.int32), num_modes),
        "cell_lon": np.tile(unique_cells[:, 1].astype(np.int32), num_modes),
        "loading": np.ravel(loadings),
        "variance_share": np.repeat(variance_shares, len(unique_cells)),
    }
    return anomalies.sparkSession.createDataFrame(pa.table(table))


def _compute_svd(
    entries: pd.DataFrame, col_index: np.ndarray, num_cols: int
) -> tuple[np.ndarray, ...]:
    """Return the singular values and right singular vectors, using incremental QR to bound memory."""
    month_index = entries.groupby(["year", "month"]).ngroup().to_numpy()
    r_factor = np.zeros((1, num_cols))
    batch_ids, row_index = np.divmod(month_index, _MONTHS_PER_BATCH)
    for batch_id in np.unique(batch_ids):
        in_batch = batch_ids == batch_id
        batch_matrix = np.zeros((row_index[in_batch].max() + 1, num_cols))
        batch_matrix[row_index[in_batch], col_index[in_batch]] = entries.value[in_batch]
        r_factor = np.linalg.qr(np.vstack([r_factor, batch_matrix]), mode="r")
    return np.linalg.svd(r_factor, full_matrices=False)[1:]
