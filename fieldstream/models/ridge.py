"""Single-pass ridge regression for datasets with few features and very many rows.

MLlib's `LinearRegression` would build a vector object per row, and scan the rows a second time for its summary.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_ridge(
    df: DataFrame, features: Sequence[Column], label: Column, penalty: float = 1e-6
) -> list[float] | None:
    """Return the least-squares feature weights, or None if there are no rows. Features must not be null.

    Each batch is reduced to a partial Gram matrix, and Spark sums the results. The L2 `penalty` is scaled by each
    feature's magnitude and keeps constant or duplicate features from making the normal equations singular.
    """

    def compute_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.vstack([array.to_numpy() for array in batch.columns])
            partial_gram = np.einsum("in,jn->ij", values, values).ravel()
            yield pa.record_batch(
                {"cell": np.arange(len(partial_gram)), "total": partial_gram}
            )

    columns = [
        column.cast("double").alias(f"column_{index}")
        for index, column in enumerate([*features, label])
    ]
    cells = (
        df.select(columns)
        .mapInArrow(compute_gram, "cell bigint, total double")
        .groupBy("cell")
        .agg(F.sum("total"))
    )
    totals = [total for _, total in sorted(cells.collect())]
    if not totals:
        return None
    gram = np.reshape(totals, (len(columns), len(columns)))
    xtx, xty = gram[:-1, :-1], gram[:-1, -1]
    return np.linalg.solve(xtx + penalty * np.diag(xtx.diagonal() + 1), xty).tolist()
