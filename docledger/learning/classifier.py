"""A linear classifier over token sets, and its train/test split."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    col,
    count,
    get,
    lit,
    when,
)

from docledger.sources.scratch import checkpoint

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Together these bound the size of the model, which is sent to every task.
NUM_FEATURES = 1 << 16
MAX_CLASSES = 256


def data_split(hex_digest: Column, is_labelled: Column) -> Column:
    """Hold out 25% of labelled rows for testing, by hash so that the split is deterministic."""
    is_held_out = hex_digest.rlike(r"[0-3]\z")
    return when(~is_labelled, UNLABELLED).when(is_held_out, TEST).otherwise(TRAIN)


@dataclass(frozen=True)
class TokenClassifier:
    """Multinomial logistic regression. Fitting is skipped if there are fewer than two classes."""

    classes: list[str]
    vectorizer: HashingTF | None = None
    regression: LogisticRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        penalty: float = 1.0,
        steps: int = 25,
        features: int = NUM_FEATURES,
        max_classes: int = MAX_CLASSES,
    ) -> "TokenClassifier":
        """Train on ``tokens`` and ``label``, collapsing duplicate rows into sample weights.

        No tokens are pruned: each is hashed to one of ``features`` weights per class. ``penalty``
        is the precision of a Gaussian prior (L2 regularization), so it matters less with more data.
        """
        weighted_df = checkpoint(
            train_df.groupBy("tokens", "label").agg(count("*").alias("weight"))
        )
        class_counts = dict(
            weighted_df.groupBy("label").sum("weight").take(max_classes + 1)
        )
        if len(class_counts) > max_classes:
            raise ValueError(f"the labels hold more than {max_classes} classes")
        classes = sorted(class_counts)
        if len(classes) < 2:
            return cls(classes)

        vectorizer = HashingTF(
            numFeatures=features, binary=True, inputCol="tokens", outputCol="features"
        )
        label_index = array_position(lit(classes), col("label")) - 1
        regression = LogisticRegression(
            weightCol="weight",
            regParam=penalty / sum(class_counts.values()),
            standardization=False,
            maxIter=steps,
        ).fit(vectorizer.transform(weighted_df).withColumn("label", label_index))
        return cls(classes, vectorizer, regression)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``tokens`` with ``probabilities``, an array in the order of ``classes``."""
        passthrough_cols = [name for name in df.columns if name != "tokens"]
        if self.regression is None:
            probabilities = array_repeat(lit(1.0), len(self.classes))
        else:
            df = self.regression.transform(self.vectorizer.transform(df))
            probabilities = vector_to_array(col("probability"))
        return df.select(*passthrough_cols, probabilities.alias("probabilities"))

    def probability_of(self, label: str) -> Column:
        """Return the probability of ``label`` in scored rows, or 0 if it was unseen in training."""
        if label not in self.classes:
            return lit(0.0)
        return col("probabilities")[self.classes.index(label)]

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``tokens`` with the ``predicted`` class and its probability, ``confidence``."""
        max_probability = array_max("probabilities")
        class_index = array_position("probabilities", max_probability).cast("int") - 1
        predicted = get(lit(self.classes).cast("array<string>"), class_index)
        prediction_cols = {
            "predicted": predicted,
            "confidence": F.round(max_probability, 4),
        }
        return self.score(df).withColumns(prediction_cols).drop("probabilities")
