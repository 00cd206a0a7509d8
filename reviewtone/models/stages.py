"""``pyspark.ml`` pipeline stages for the sparse and dense models, with tuning and persistence."""

from abc import abstractmethod
from dataclasses import replace

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasMaxIter
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtone.functions.labels import binarize
from reviewtone.models.dense import DenseModel, fit_on_pooled, fit_idf
from reviewtone.models.sparse import SparseModel
from reviewtone.models.store import load_model
from reviewtone.operators.cleaning import Cleaner, collect_stop_words
from reviewtone.operators.fitting import FitSettings
from reviewtone.operators.phrases import NeighbourCounts, join_phrases
from reviewtone.operators.skipgram import SkipGramSettings, train_skip_gram
from reviewtone.operators.terms import TermSettings
from reviewtone.sources.storage import Release, materialize
from reviewtone.sources.word_lists import WORD_LISTS, read_word_list


def _param(name: str, doc: str, converter=TypeConverters.toInt) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class SentimentModel(Model, HasInputCol, MLReadable, MLWritable):
    """Fitted pipeline stage that scores raw text, adding the columns from ``model.score``."""

    def __init__(
        self, model: SparseModel | DenseModel | None = None, inputCol: str = "review"
    ):
        super().__init__()
        self.model = model
        self._set(inputCol=inputCol)

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the full model along with the stage's params."""
        return _Writer(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for stages saved with :meth:`write`."""
        return _Reader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.score(dataset, self.getInputCol())


class _SentimentEstimator(
    Estimator,
    HasInputCol,
    HasLabelCol,
    HasMaxIter,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Base estimator for ``positive``/``negative`` or 1/0 labels. Other labels are ignored."""

    c = _param("c", "the inverse strength of the penalty", TypeConverters.toFloat)
    wordLists = _param(
        "wordLists", "a folder of word lists, or ''", TypeConverters.toString
    )

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(inputCol="review", labelCol="sentiment", wordLists="")
        self._setDefault(c=FitSettings.c, maxIter=FitSettings.max_iter)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> SentimentModel:
        label = F.col(self.getLabelCol()).cast("string")
        numeric_label = label.try_cast("double")
        target = F.coalesce(
            binarize(label), F.when(numeric_label.isin(0, 1), numeric_label)
        ).alias("target")
        df = dataset.select(F.col(self.getInputCol()).alias("review"), target)
        word_lists_dir = self.getOrDefault("wordLists")
        word_lists = [
            read_word_list(dataset.sparkSession, word_lists_dir, name)
            for name in WORD_LISTS
        ]
        fit_settings = FitSettings(self.getOrDefault("c"), self.getMaxIter())
        return SentimentModel(
            self._learn(df, word_lists, fit_settings), self.getInputCol()
        )

    @abstractmethod
    def _learn(
        self, df: DataFrame, word_lists: list[DataFrame], fit_settings: FitSettings
    ) -> SparseModel | DenseModel:
        """Fit a model on a DataFrame with a ``review`` column and a nullable ``target``."""


class SparseSentiment(_SentimentEstimator):
    """Fits the TF-IDF model to the cleaned text of the labelled rows."""

    maxFeatures = _param("maxFeatures", "the most terms in the vocabulary")
    longestTerm = _param("longestTerm", "the most words in a term")

    def __init__(self, **params: object):
        super().__init__(**params)
        defaults = TermSettings()
        self._setDefault(
            maxFeatures=defaults.max_features, longestTerm=defaults.ngram_range[1]
        )

    def _learn(
        self, df: DataFrame, word_lists: list[DataFrame], fit_settings: FitSettings
    ) -> SparseModel:
        term_settings = TermSettings(
            stop_words=collect_stop_words(word_lists[0], "vectorizer"),
            ngram_range=(1, self.getOrDefault("longestTerm")),
            max_features=self.getOrDefault("maxFeatures"),
        )
        cleaner = Cleaner.from_word_lists(*word_lists)
        train_df = materialize(cleaner.text(df.dropna(subset="target")).drop("review"))
        return replace(
            SparseModel.fit(train_df, "cleaned", term_settings, fit_settings),
            cleaner=cleaner,
        )


class DenseSentiment(_SentimentEstimator):
    """Fits word vectors and IDF on all rows, and the classifier on the labelled rows."""

    dimensions = _param("dimensions", "the width of a word vector")
    passes = _param("passes", "the passes over the texts that train the vectors")
    phrases = _param(
        "phrases", "whether phrases become tokens", TypeConverters.toBoolean
    )

    def __init__(self, **params: object):
        super().__init__(**params)
        defaults = SkipGramSettings()
        self._setDefault(
            dimensions=defaults.dimensions, passes=defaults.passes, phrases=False
        )

    def _learn(
        self, df: DataFrame, word_lists: list[DataFrame], fit_settings: FitSettings
    ) -> DenseModel:
        cleaner = Cleaner.from_word_lists(*word_lists)
        with_id_df = df.withColumn("id", F.monotonically_increasing_id())
        tokens_df = materialize(cleaner.negated(with_id_df).drop("review"))
        if self.getOrDefault("phrases"):
            cleaner = replace(
                cleaner, phrases=materialize(NeighbourCounts(tokens_df).phrases())
            )
            tokens_df = materialize(join_phrases(tokens_df, cleaner.phrases))
        params = {name: self.getOrDefault(name) for name in ("dimensions", "passes")}
        vectors = materialize(
            train_skip_gram(tokens_df, ["id"], SkipGramSettings(**params))
        )
        idf = materialize(fit_idf(tokens_df, F.col("tokens")))
        classifier = fit_on_pooled(
            tokens_df.dropna(subset="target"), vectors, idf, fit_settings
        )
        return DenseModel(vectors, idf, classifier, cleaner)


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        # Write the params last: loading requires them, so a partial save cannot be loaded.
        self.instance.model.save(Release(self.sparkSession, f"{path}/model", 0))
        super().saveImpl(path)


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> SentimentModel:
        stage = super().load(path)
        stage.model = load_model(Release(self.sparkSession, f"{path}/model", 0))
        return stage
