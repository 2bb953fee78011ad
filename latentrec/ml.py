"""``pyspark.ml`` estimators, for use in pipelines, tuners and evaluators.

::

    model = SGDFactorizer(userCol="userId", itemCol="movieId", timeCol="timestamp").fit(train)
    RegressionEvaluator(labelCol="rating").evaluate(model.transform(test))
"""

from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasHandleInvalid,
    HasMaxIter,
    HasPredictionCol,
    HasRegParam,
    HasSeed,
    HasStepSize,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from latentrec.functions.hashing import DEFAULT_SEED
from latentrec.operators import scoring
from latentrec.operators.als import AlsSettings, fit_als
from latentrec.operators.descent import SgdSettings
from latentrec.operators.ingest import conform_to_schema
from latentrec.operators.joint_sgd import fit_joint
from latentrec.operators.recommend import recommend
from latentrec.operators.sgd import fit_alternating, fit_frozen
from latentrec.schema import ITEM, USER, Factors, Side
from latentrec.scratch import materialize
from latentrec.sources.model_store import ModelStore


def _param(name: str, doc: str, converter=TypeConverters.toString) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _PairParams(HasPredictionCol):
    userCol = _param("userCol", "the column of user ids")
    itemCol = _param("itemCol", "the column of item ids")

    def __init__(self):
        super().__init__()
        self._setDefault(userCol=USER.id, itemCol=ITEM.id)

    def getUserCol(self) -> str:
        return self.getOrDefault(self.userCol)

    def setUserCol(self, value: str) -> Self:
        return self._set(userCol=value)

    def getItemCol(self) -> str:
        return self.getOrDefault(self.itemCol)

    def setItemCol(self, value: str) -> Self:
        return self._set(itemCol=value)

    def setPredictionCol(self, value: str) -> Self:
        return self._set(predictionCol=value)

    def _id_column(self, side: Side) -> str:
        return self.getUserCol() if side == USER else self.getItemCol()


class FactorModel(Model, _PairParams, MLReadable, MLWritable):
    """Scores user-item pairs by the dot product of their factor vectors."""

    coldStartStrategy = _param(
        "coldStartStrategy",
        "'drop' pairs with an unknown id, or keep all and give those 'nan'",
    )
    dropZeroScores = _param(
        "dropZeroScores",
        "whether scores of exactly 0 are dropped too",
        TypeConverters.toBoolean,
    )

    def __init__(self, factors: Factors, **params):
        super().__init__()
        self.factors = factors
        self._setDefault(coldStartStrategy="drop", dropZeroScores=True)
        self._set(**params)

    @property
    def rank(self) -> int:
        return self.factors.rank

    @property
    def userFactors(self) -> DataFrame:
        """User factors with MLlib's column names, ``id`` and ``features``."""
        return self.factors.users.select(USER.id, "factors").toDF("id", "features")

    @property
    def itemFactors(self) -> DataFrame:
        return self.factors.items.select(ITEM.id, "factors").toDF("id", "features")

    def setColdStartStrategy(self, value: str) -> Self:
        return self._set(coldStartStrategy=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction_col = self.getPredictionCol()
        id_cols = (self.getUserCol(), self.getItemCol())
        strategy = self.getOrDefault(self.coldStartStrategy)
        if strategy == "nan":
            scored = scoring.predict(dataset, self.factors, prediction_col, ids=id_cols)
            return scored.fillna(float("nan"), [prediction_col])
        if strategy != "drop":
            raise ValueError(f"coldStartStrategy must be 'drop' or 'nan': {strategy}")
        if self.getOrDefault(self.dropZeroScores):
            return scoring.transform(dataset, self.factors, prediction_col, id_cols)
        return scoring.predict(dataset, self.factors, prediction_col, "inner", id_cols)

    def recommendForAllUsers(self, numItems: int) -> DataFrame:
        """Return the top items and their ``score``, with one row per user and ``pos``."""
        return self._recommend(USER, numItems)

    def recommendForAllItems(self, numUsers: int) -> DataFrame:
        return self._recommend(ITEM, numUsers)

    def recommendForUserSubset(self, dataset: DataFrame, numItems: int) -> DataFrame:
        return self._recommend(USER, numItems, dataset)

    def recommendForItemSubset(self, dataset: DataFrame, numUsers: int) -> DataFrame:
        return self._recommend(ITEM, numUsers, dataset)

    def _recommend(
        self, side: Side, k: int, subset: DataFrame | None = None
    ) -> DataFrame:
        id_col = self._id_column(side)
        other_id_col = self._id_column(side.other)
        subset_ids = None if subset is None else subset.select(id_col).toDF(side.id)
        return recommend(self.factors, side, k, subset_ids).toDF(
            id_col, "pos", other_id_col, "score"
        )

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        ModelStore(self.sparkSession, f"{path}/factors").save(self.instance.factors)
        super().saveImpl(path)


class _ModelReader(MLReader):
    def load(self, path: str) -> FactorModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = FactorModel(
            ModelStore(self.sparkSession, f"{path}/factors").latest().factors()
        )
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class _Factorizer(
    Estimator,
    _PairParams,
    HasMaxIter,
    HasRegParam,
    HasSeed,
    HasHandleInvalid,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    rank = _param("rank", "the length of each vector", TypeConverters.toInt)
    ratingCol = _param("ratingCol", "the column of ratings")
    timeCol = _param(
        "timeCol", "the column that orders ratings; optional unless it is set"
    )

    def __init__(self, defaults: dict, params: dict):
        super().__init__()
        self._setDefault(
            ratingCol="rating",
            timeCol="rated_at",
            handleInvalid="error",
            seed=DEFAULT_SEED,
        )
        self._setDefault(**defaults)
        self._set(**params)

    def setRatingCol(self, value: str) -> Self:
        return self._set(ratingCol=value)

    def setRank(self, value: int) -> Self:
        return self._set(rank=value)

    def setMaxIter(self, value: int) -> Self:
        return self._set(maxIter=value)

    def setRegParam(self, value: float) -> Self:
        return self._set(regParam=value)

    def setSeed(self, value: int) -> Self:
        return self._set(seed=value)

    def setParams(self, **params) -> Self:
        return self._set(**params)

    def _ratings(self, dataset: DataFrame) -> DataFrame:
        """Materialize the valid ratings, since ``dataset`` may be expensive or nondeterministic."""
        time_col = self.getOrDefault(self.timeCol)
        has_time_col = self.isSet(self.timeCol) or time_col in dataset.columns
        conformed = conform_to_schema(
            dataset,
            {
                USER.id: self._id_column(USER),
                ITEM.id: self._id_column(ITEM),
                "rating": self.getOrDefault(self.ratingCol),
                "rated_at": time_col if has_time_col else None,
            },
        )
        if self.getHandleInvalid() not in ("error", "skip"):
            raise ValueError(
                f"handleInvalid must be 'error' or 'skip': {self.getHandleInvalid()}"
            )
        if (
            self.getHandleInvalid() == "error"
            and (row := conformed.rejected.first()) is not None
        ):
            raise ValueError(
                f"not a valid rating: {row}; set handleInvalid='skip' to go on"
            )
        return materialize(conformed.ratings, "ratings")


class SGDFactorizer(_Factorizer, HasStepSize):
    """Matrix factorization by regularized SGD, with ``maxIter + 1`` passes over the ratings.

    The ``frozen`` schedule trains each side against the other's initial vectors and needs only
    one shuffle. ``alternating`` updates one side at a time and ``joint`` updates both on every
    rating; these two shuffle vectors on each pass but are far more accurate.
    """

    schedule = _param("schedule", "frozen, alternating or joint")

    def __init__(self, **params):
        default_settings = SgdSettings()
        defaults = {
            "rank": default_settings.rank,
            "maxIter": default_settings.passes - 1,
            "regParam": default_settings.penalty,
            "stepSize": default_settings.step_size,
            "schedule": "frozen",
        }
        super().__init__(defaults, params)

    def setStepSize(self, value: float) -> Self:
        return self._set(stepSize=value)

    def _fit(self, dataset: DataFrame) -> FactorModel:
        trainers = {
            "frozen": fit_frozen,
            "alternating": fit_alternating,
            "joint": fit_joint,
        }
        schedule = self.getOrDefault(self.schedule)
        if schedule not in trainers:
            raise ValueError(f"schedule must be one of {list(trainers)}: {schedule}")
        settings = SgdSettings(
            rank=self.getOrDefault(self.rank),
            passes=self.getMaxIter() + 1,
            penalty=self.getRegParam(),
            step_size=self.getStepSize(),
            seed=self.getSeed(),
        )
        return self._copyValues(
            FactorModel(trainers[schedule](self._ratings(dataset), settings))
        )


class ALSFactorizer(_Factorizer):
    """Alternating least squares, non-negative by default, for ids of up to 64 bits."""

    nonnegative = _param(
        "nonnegative", "keep all factors at or above 0", TypeConverters.toBoolean
    )

    def __init__(self, **params):
        default_settings = AlsSettings()
        defaults = {
            "rank": default_settings.rank,
            "maxIter": default_settings.iterations,
            "regParam": default_settings.penalty,
            "nonnegative": default_settings.nonnegative,
        }
        super().__init__(defaults, params)

    def setNonnegative(self, value: bool) -> Self:
        return self._set(nonnegative=value)

    def _fit(self, dataset: DataFrame) -> FactorModel:
        settings = AlsSettings(
            rank=self.getOrDefault(self.rank),
            iterations=self.getMaxIter(),
            penalty=self.getRegParam(),
            seed=self.getSeed(),
            nonnegative=self.getOrDefault(self.nonnegative),
        )
        factors = fit_als(self._ratings(dataset), settings)
        return self._copyValues(FactorModel(factors, dropZeroScores=False))
