"""Custom ``pyspark.ml`` stages that persist inside a ``PipelineModel``.

* :class:`Standardizer` z-scores columns with the *population* std and maps constant
  columns to 0 (MLlib's ``StandardScaler`` divides by the sample std and does not
  centre by default). Fitting is one aggregate; the statistics are model params.
* :class:`Indicators` adds one 0/1 column per vocabulary value, ``{prefix}_{value}``;
  other values and NULL give all zeros. :class:`IndicatorEstimator` fits the
  vocabulary (sorted distinct values of the training rows, capped in size).

Both keep their state in JSON-friendly params, so ``PipelineModel.save``/``load``
round-trips them with the forest.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.operators.scaling import column_statistics, zscore_expression


class _HasInputCols(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to scale", TypeConverters.toListString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)


class Standardizer(Estimator, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fits population mean and std of ``inputCols``; see the module docstring."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _fit(self, df: DataFrame) -> "StandardizerModel":
        cols = self.getInputCols()
        stats = {r["column"]: r for r in column_statistics(df, cols).collect()}
        return StandardizerModel(
            inputCols=cols,
            means=[stats[c]["mean"] for c in cols],
            stds=[stats[c]["std"] for c in cols],
            mins=[stats[c]["min"] for c in cols],
            maxs=[stats[c]["max"] for c in cols],
        )


class StandardizerModel(Model, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "column means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "population stds", TypeConverters.toListFloat)
    mins = Param(Params._dummy(), "mins", "column minimums", TypeConverters.toListFloat)
    maxs = Param(Params._dummy(), "maxs", "column maximums", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, means=None, stds=None, mins=None, maxs=None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def statistics(self) -> list[dict]:
        g = self.getOrDefault
        return [
            {"column": c, "mean": m, "std": s, "min": lo, "max": hi}
            for c, m, s, lo, hi in zip(g(self.inputCols), g(self.means), g(self.stds), g(self.mins), g(self.maxs))
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        by_name = {s["column"]: s for s in self.statistics()}
        out = []
        for c in df.columns:
            s = by_name.get(c)
            if s is None:
                out.append(F.col(c))
                continue
            lit = lambda v: F.lit(v).cast("double")
            out.append(
                zscore_expression(F.col(c).cast("double"), lit(s["mean"]), lit(s["std"]), lit(s["min"]), lit(s["max"])).alias(c)
            )
        return df.select(*out)


class _IndicatorParams(Params):
    inputCol = Param(Params._dummy(), "inputCol", "text column to encode", TypeConverters.toString)
    prefix = Param(Params._dummy(), "prefix", "output column prefix", TypeConverters.toString)

    def indicator_names(self, values) -> list[str]:
        return [f"{self.getOrDefault(self.prefix)}_{v}" for v in values]


class Indicators(Transformer, _IndicatorParams, DefaultParamsReadable, DefaultParamsWritable):
    """One 0/1 column per vocabulary value; the input column is dropped."""

    vocabulary = Param(Params._dummy(), "vocabulary", "encoded values, in output order", TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol=None, prefix=None, vocabulary=None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def getVocabulary(self) -> list[str]:
        return self.getOrDefault(self.vocabulary)

    def output_names(self) -> list[str]:
        return self.indicator_names(self.getVocabulary())

    def _transform(self, df: DataFrame) -> DataFrame:
        c = F.col(self.getOrDefault(self.inputCol))
        names = self.output_names()
        flags = [F.when(c == F.lit(v), 1.0).otherwise(0.0).alias(n) for v, n in zip(self.getVocabulary(), names)]
        return df.select(*[x for x in df.columns if x != self.getOrDefault(self.inputCol)], *flags)


MAX_VOCABULARY = 1000


class IndicatorEstimator(Estimator, _IndicatorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a sorted vocabulary of the non-null values of ``inputCol``."""

    maxValues = Param(Params._dummy(), "maxValues", "largest vocabulary accepted", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol=None, prefix=None, maxValues=MAX_VOCABULARY):
        super().__init__()
        self._setDefault(maxValues=MAX_VOCABULARY)
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _fit(self, df: DataFrame) -> Indicators:
        col = self.getOrDefault(self.inputCol)
        limit = self.getOrDefault(self.maxValues)
        values = (
            df.where(F.col(col).isNotNull()).select(col).distinct().orderBy(col).limit(limit + 1).collect()
        )
        if len(values) > limit:
            raise ValueError(f"{col} has more than {limit} distinct values; pin a vocabulary instead")
        return Indicators(
            inputCol=col, prefix=self.getOrDefault(self.prefix), vocabulary=[r[0] for r in values]
        )
