"""The training-only preprocessing as a ``pyspark.ml`` Estimator.

``ClinicalPreprocessor.fit`` learns median fills, standard scaling and mode
fills with one-hot vocabularies from the rows it is given (the training
split); the fitted ``ClinicalPreprocessorModel`` is one ``select`` that adds
the processed feature columns, so it can sit in a ``Pipeline`` before an
MLlib classifier and is saved and loaded with MLlib's own persistence.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable

from riskspark.functions import clinical
from riskspark.operators import preprocess as pp
from riskspark.operators.features import FeatureSpec, feature_columns


class _PreprocessorParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric feature columns",
                        typeConverter=TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical feature columns",
                            typeConverter=TypeConverters.toListString)

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=list(clinical.NUMERIC_FEATURES),
                         categoricalCols=list(clinical.CATEGORICAL_FEATURES))


class ClinicalPreprocessor(Estimator, _PreprocessorParams, DefaultParamsWritable, DefaultParamsReadable):
    @keyword_only
    def __init__(self, numericCols=None, categoricalCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset):
        numeric = pp.fit_numeric(dataset, self.getOrDefault("numericCols"))
        categorical = pp.fit_categories(dataset, self.getOrDefault("categoricalCols"))
        specs = pp.fitted_specs(numeric, categorical)
        return ClinicalPreprocessorModel(specsJson=json.dumps([s.__dict__ for s in specs]))


class ClinicalPreprocessorModel(Model, DefaultParamsWritable, DefaultParamsReadable):
    specsJson = Param(Params._dummy(), "specsJson", "fitted feature transforms as JSON",
                      typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, specsJson=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def specs(self) -> list[FeatureSpec]:
        return [FeatureSpec(**d) for d in json.loads(self.getOrDefault("specsJson"))]

    def _transform(self, dataset):
        return dataset.select("*", *feature_columns(self.specs()))
