"""Between Arrow batches and NumPy, for the steps that do matrix arithmetic inside tasks."""

import numpy as np
import pyarrow as pa


def to_matrix(arrays: pa.ListArray) -> np.ndarray:
    """A non-empty column of equally long arrays as a new matrix. Null elements become NaN."""
    return (
        arrays.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(arrays), -1)
    )
