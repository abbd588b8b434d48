"""Sums of arrays that tasks computed, one row each."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def summed_rows(parts: DataFrame, kind: str) -> np.ndarray:
    """Add up ``parts`` (row int, cells array<kind>) row by row; the result has one line per row, in order."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"][:1], "cells": [np.sum(np.stack(rows["cells"]), axis=0)]})

    rows = parts.groupBy("row").applyInPandas(add, f"row int, cells array<{kind}>").collect()
    return np.array([r["cells"] for r in sorted(rows)])
