"""Fingerprints that let a resumed job verify that its checkpoint matches its input."""

import hashlib
import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.values import named


def compute_fingerprint(dfs: Sequence[DataFrame], settings: Any = None) -> str:
    """Return a short hash of the schemas, data and settings that is independent of row order."""
    payload = [settings, *[(df.dtypes, _table_digest(df)) for df in dfs]]
    return hashlib.sha256(json.dumps(payload, sort_keys=True).encode()).hexdigest()[:16]


def _table_digest(df: DataFrame) -> list[str]:
    columns = [named(name) for name in df.columns]
    # xxhash64 skips nulls, so each column's null flag must be hashed too.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20,0)")
    return [str(value) for value in df.agg(F.count("*"), F.sum(row_hash)).first()]
