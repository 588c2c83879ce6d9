from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "score row size copy copies stratum fingerprint identity root shard ids n_words rule target bin".split()


@pytest.fixture
def cluttered(table) -> Callable[..., DataFrame]:
    """Like `table`, but add columns with conflicting names, which operators must ignore and leave unchanged."""
    return lambda schema, *rows: table(schema, *rows).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture
def docs(cluttered) -> Callable[..., DataFrame]:
    """Return a factory for document DataFrames, e.g. `docs((1, "some text"), (2, None))`."""
    return lambda *rows: cluttered("doc_id long, text string", *rows)
