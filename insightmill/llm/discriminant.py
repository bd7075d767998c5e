"""A quality classifier: regularised quadratic discriminant analysis over document statistics.

Each class is a Gaussian with its own covariance, shrunk towards the pooled and a spherical covariance
(Friedman, "Regularized Discriminant Analysis", 1989). One aggregation over all labelled rows computes the
moments. The Cholesky factors are computed once and inlined as literals in a native column expression.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, exp, expr, lit, log1p, sqrt

from insightmill.llm.documents import select_id_and_text
from insightmill.llm.statistics import FEATURES, with_statistics

# Relative to a feature's overall variance. Keeps the covariance invertible for a class with one or identical examples.
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian: its mean, the inverse of its covariance's Cholesky factor, and its log prior."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_density(self) -> Column:
        """Return log(prior * density) for the array column `features`, up to a constant shared by all classes."""
        centred = [
            f"(features[{index}] - {value!r}D)"
            for index, value in enumerate(self.mean.tolist())
        ]
        whitened = (
            " + ".join(
                f"{weight!r}D * {centred[index]}"
                for index, weight in enumerate(row[: row_index + 1])
            )
            for row_index, row in enumerate(self.whitening.tolist())
        )
        squared_mahalanobis = expr(
            " + ".join(f"pow({component}, 2)" for component in whitened)
        )
        return (
            self.log_prior
            + float(np.log(np.diag(self.whitening)).sum())
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class Discriminant:
    """The Gaussians for labels 0 and 1 (none if either had no examples) and the prior log odds of label 1."""

    classes: tuple[Gaussian, ...]
    prior_log_odds: float

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return `(doc_id, score)` for each row from `extract_features`, including empty texts.

        The score is the probability of label 1.
        """
        log_odds = lit(self.prior_log_odds)
        if self.classes:
            log_odds = self.classes[1].log_density() - self.classes[0].log_density()
        return features_df.select("doc_id", (1 / (1 + exp(-log_odds))).alias("score"))


def extract_features(docs: DataFrame) -> DataFrame:
    """Return `(doc_id, features)` for each input row, computed from its text only.

    Ratios are square-root transformed and sizes are log transformed, to bring both closer to a normal distribution.
    """
    transformed = [
        sqrt(name) if name.endswith("_share") else log1p(name) for name in FEATURES
    ]
    return with_statistics(select_id_and_text(docs)).select(
        "document.doc_id", array(*transformed).alias("features")
    )


def fit_discriminant(
    features_df: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    pooling: float = 0.5,
    shrinkage: float = 0.02,
) -> Discriminant:
    """Fit on every row from `extract_features` whose `doc_id` has a `label` of 0 or 1.

    `pooling` is the weight of the pooled covariance in each class covariance, and `shrinkage` is the weight
    of a spherical covariance in standardised feature space. Other labels and null ids are ignored, and
    duplicate labels count once. If a class has no examples, every score is the smoothed proportion of label 1.
    """
    valid_labels = (
        labels.select("doc_id", col(label).cast("int").alias("label"))
        .where("label IN (0, 1)")
        .distinct()
    )
    dims = range(len(FEATURES))
    moments = (
        features_df.join(valid_labels, "doc_id")
        .groupBy("label")
        .agg(
            count("*").alias("size"),
            expr(f"array({', '.join(f'avg(features[{i}])' for i in dims)}) AS mean"),
            expr(
                f"array({', '.join(f'avg(features[{i}] * features[{j}])' for i in dims for j in dims)}) AS second"
            ),
        )
        .collect()
    )
    moments.sort(key=lambda row: row.label)
    class_counts = {row.label: row.size for row in moments}
    prior_log_odds = math.log(
        (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)
    )
    if len(moments) < 2:
        return Discriminant((), prior_log_odds)

    priors = np.array([class_counts[0], class_counts[1]]) / (
        class_counts[0] + class_counts[1]
    )
    means = np.array([row.mean for row in moments])
    covariances = [
        np.reshape(row.second, (len(dims), -1)) - np.outer(row.mean, row.mean)
        for row in moments
    ]
    pooled = np.average(covariances, axis=0, weights=priors)
    variances = np.diag(pooled) + priors @ (means - priors @ means) ** 2
    variances = np.where(variances > 1e-12, variances, 1.0)

    classes = []
    for mean, covariance, prior in zip(means, covariances, priors, strict=True):
        blended = (1 - pooling) * covariance + pooling * pooled
        ridge = shrinkage * np.mean(np.diag(blended) / variances) + _MIN_VARIANCE
        cholesky_factor = np.linalg.cholesky(
            (1 - shrinkage) * blended + ridge * np.diag(variances)
        )
        classes.append(Gaussian(mean, np.linalg.inv(cholesky_factor), math.log(prior)))
    return Discriminant(tuple(classes), prior_log_odds)
