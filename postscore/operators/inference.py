"""Model inference on executors: sequence-classifier logits.

An iterator pandas UDF: Arrow moves text to the Python worker in batches, and
the model is loaded once per Python worker, not once per task, batch or row.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# A model loader returns a function from a list of texts to an (n, 2) array of logits.
Loader = Callable[[], Callable[[list], np.ndarray]]

_MODELS: dict = {}


def loaded_model(model_id: str, loader: Loader) -> Callable[[list], np.ndarray]:
    """The model of this Python worker, loaded at its first use.

    Tasks reach this function by its import path, so all tasks of a worker share one cache.
    """
    if model_id not in _MODELS:
        _MODELS[model_id] = loader()
    return _MODELS[model_id]


def standin_model_loader() -> Callable[[list], np.ndarray]:
    """The stand-in model in Python: logits [0, (h - 32768) / 8192], h from the MD5 of the text.

    It equals ``functions.scores.standin_logits`` and exists to exercise the
    distributed model path; it has no predictive meaning.
    """

    def predict(texts: list) -> np.ndarray:
        out = np.zeros((len(texts), 2))
        for i, t in enumerate(texts):
            if t is None:
                out[i, :] = np.nan
                continue
            h = int(hashlib.md5(t.encode("utf-8")).hexdigest()[:4], 16)
            out[i, 1] = (h - 32768) / 8192
        return out

    return predict


def model_logits(text: Column, loader: Loader = standin_model_loader, batch_size: int = 256,
                 model_id: str = "stand-in") -> Column:
    """Logits per text from a model loaded once per Python worker, in mini-batches.

    ``model_id`` names the model that ``loader`` gives: two models need two ids.
    """

    @pandas_udf("array<double>")
    def _infer(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = loaded_model(model_id, loader)
        for s in batches:
            texts = s.tolist()
            parts = [model(texts[i:i + batch_size]) for i in range(0, len(texts), batch_size)]
            arr = np.concatenate(parts) if parts else np.zeros((0, 2))
            yield pd.Series([list(map(float, r)) for r in arr])

    # Non-deterministic so that Catalyst never duplicates the call when a later
    # expression or filter refers to its result.
    return _infer.asNondeterministic()(text)


def model_scorer(loader: Loader = standin_model_loader, batch_size: int = 256, model_id: str = "stand-in"):
    """A scorer (see ``operators.scoring``) backed by ``model_logits``."""

    def scorer(df: DataFrame, text_col: str) -> DataFrame:
        udf_col = model_logits(F.col(text_col), loader, batch_size, model_id)
        return df.withColumn("logits", udf_col)

    return scorer
