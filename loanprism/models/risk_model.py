"""A fitted classifier together with its encoders, which can be saved and applied to new applicants."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnull, when

from loanprism.functions.risk import risk_tier
from loanprism.models.classifiers import predict
from loanprism.models.features import LOAN_FEATURES, applicant_features, encode

_ENCODER_SCHEMA = "feature string, category string, code int"


@dataclass(frozen=True)
class RiskModel:
    encoders: DataFrame
    classifier: PipelineModel

    def save(self, path: str) -> None:
        """Save the encoders and classifier under ``path``, which must not already contain a model."""
        self.encoders.write.parquet(f"{path}/encoders")
        self.classifier.save(f"{path}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        encoders = spark.read.schema(_ENCODER_SCHEMA).parquet(f"{path}/encoders")
        return cls(encoders, PipelineModel.load(f"{path}/classifier"))

    def score_applicants(
        self, applicants: DataFrame, code_book: DataFrame
    ) -> DataFrame:
        """Return each coded applicant's default probability and risk tier, or nulls if it cannot be scored.

        ``outcome`` is 'scored', 'missing_number', or 'unseen_label' for a category not seen during training.
        """
        has_unseen_label = greatest(
            *[isnull(name) for name in LOAN_FEATURES.categorical]
        )
        outcome = when(~LOAN_FEATURES.is_complete(), "missing_number").when(
            has_unseen_label, "unseen_label"
        )
        encoded = encode(applicant_features(applicants, code_book), self.encoders)
        # Fill nulls with zero so all rows are scored in one pass; predictions for the imputed rows are discarded.
        imputed = encoded.withColumn("outcome", outcome.otherwise("scored")).fillna(
            0, LOAN_FEATURES.names
        )
        is_scored = col("outcome") == "scored"
        probability = col("probability")
        return predict(self.classifier, imputed).select(
            "applicant_id",
            "outcome",
            when(is_scored, probability).alias("probability"),
            when(is_scored, risk_tier(probability)).alias("risk_tier"),
        )
