"""Spark ML pipeline stages for tokenization and embedding, so that a saved model can score raw text directly."""

from __future__ import annotations

import json

from pyspark.ml import Transformer
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from postlens.models.features import with_tokens
from postlens.models.word_vectors import WordVectors
from postlens.session import create_small_dataframe


class _Stage(Transformer, MLReadable, MLWritable):
    """Base class for stages without parameters, which may persist tables in their save directory."""

    def save_tables(self, path: str) -> None:
        """Save the stage's fitted state, if any."""

    @classmethod
    def from_tables(cls, spark: SparkSession, path: str) -> _Stage:
        return cls()

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: _Stage) -> None:
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        stage_cls = type(self._stage)
        metadata = {
            "class": f"{stage_cls.__module__}.{stage_cls.__name__}",
            "uid": self._stage.uid,
            "paramMap": {},
        }
        create_small_dataframe(
            self.sparkSession, [(json.dumps(metadata),)], "value string"
        ).write.text(f"{path}/metadata")
        self._stage.save_tables(path)


class _StageReader(MLReader):
    def __init__(self, kind: type[_Stage]) -> None:
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> _Stage:
        return self._kind.from_tables(self.sparkSession, path)


class TextTokenizer(_Stage):
    """Tokenizes ``text`` into a ``tokens`` column. Null text is treated as empty."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_tokens(dataset)


class MeanEmbedding(_Stage):
    """Replaces ``tokens`` with ``features``, the mean of the tokens' word vectors."""

    def __init__(self, vectors: WordVectors) -> None:
        super().__init__()
        self.vectors = vectors

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.vectors.with_features(dataset)

    def save_tables(self, path: str) -> None:
        self.vectors.save(path)

    @classmethod
    def from_tables(cls, spark: SparkSession, path: str) -> MeanEmbedding:
        return cls(WordVectors.load(spark, path))
