"""The search kernel and model calls on rows made up for the test."""

import types

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from chunkwise.functions import models


def test_vectors_leave_a_task_after_each_call():
    """The model's results are handed on in parts as large as a call, not as the batch of texts."""
    embed = []
    udf = models.F.pandas_udf
    models.F.pandas_udf = lambda kind: lambda function: embed.append(function) or (lambda text: None)
    try:
        models.embed(None, dims=16, batch_size=10)
    finally:
        models.F.pandas_udf = udf
    assert [len(part) for part in embed[0](iter([pd.Series(["a text"] * 25)]))] == [10, 10, 5]
