"""Learn behavioral feature weights from subsequent purchases."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS, Settings
from shelfrank.operators.candidates import COOCCURRENCE, HISTORY
from shelfrank.operators.groups import top_n
from shelfrank.operators.metrics import mark_hits
from shelfrank.operators.ranking import FEATURES
from shelfrank.plans.holdout import Holdout, hold_out
from shelfrank.sources.scratch import materialize
from shelfrank.sources.stored import publish, read_published

INTERCEPT = "intercept"

# The objective is mean log loss + L2_PENALTY * sum of squared weights.
L2_PENALTY = 0.00005

# Model terms as SQL over a scaled candidate pool: the four heuristic terms, and an extended set.
BEHAVIORAL_TERMS = {name: f"scaled_{name}" for name in FEATURES}
RANKER_TERMS = {
    **BEHAVIORAL_TERMS,
    "from_history": f"source = '{HISTORY}'",
    "from_cooccurrence": f"source = '{COOCCURRENCE}'",
    "source_standing": "1 / log2(source_rank + 1)",
    "raw_recency": "recency_score",
}


@dataclass(frozen=True)
class PurchaseModel:
    """A logistic regression model of purchase probability, stored as one weight per term."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, run: Holdout, terms: Mapping[str, str] = BEHAVIORAL_TERMS
    ) -> PurchaseModel:
        """Fit on all candidates in ``run``. Return an empty model unless both classes occur."""
        features = F.array(*(F.expr(term).cast("double") for term in terms.values()))
        examples = mark_hits(
            run.recommendations.scaled_pools(), run.truth, by_visitor=True
        ).select(
            F.col("earned").isNotNull().cast("double").alias("label"),
            features.alias("features"),
        )
        examples = materialize(examples, "examples")
        if not examples.agg(F.min("label") < F.max("label")).first()[0]:
            return cls({})
        estimator = LogisticRegression(
            regParam=2 * L2_PENALTY, standardization=False, tol=1e-9, maxIter=200
        )
        model = estimator.fit(
            examples.withColumn("features", array_to_vector("features"))
        )
        weights = {INTERCEPT: model.intercept, **dict(zip(terms, model.coefficients))}
        # Round because the last digits vary with the order in which partitions are summed.
        return cls({term: round(float(weight), 5) for term, weight in weights.items()})

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame of (``term``, ``weight``) rows."""
        return spark.createDataFrame(
            list(self.weights.items()), "term string, weight double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model so that scoring can run without retraining."""
        publish(self.as_table(spark), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PurchaseModel:
        """Load a saved model."""
        return cls(dict(read_published(spark, path).collect()))

    def rank(self, scaled_pools: DataFrame, k: int) -> DataFrame:
        """Return each visitor's top ``k`` candidates by purchase log odds."""
        score = F.lit(self.weights.get(INTERCEPT, 0.0))
        for term, expression in RANKER_TERMS.items():
            score += self.weights.get(term, 0.0) * F.expr(expression).cast("double")
        scored = scaled_pools.withColumn("model_score", score)
        top_k = top_n(
            scored, ["visitorid"], [F.desc("model_score"), "itemid"], k, "learned_rank"
        )
        return top_k.select("visitorid", "learned_rank", "itemid", "model_score")


def train_ranker(
    train: DataFrame,
    catalog: DataFrame | None,
    settings: Settings = DEFAULTS,
    run: Holdout | None = None,
) -> PurchaseModel:
    """Train on ``train`` only, splitting it again by time into features and purchase labels.

    Pass that holdout as ``run`` if it is already computed. Falls back to the configured heuristic
    weights when the event log is too small to train on.
    """
    model = PurchaseModel.fit(run or hold_out(train, catalog, settings), RANKER_TERMS)
    return model if model.weights else PurchaseModel(vars(settings.weights))
