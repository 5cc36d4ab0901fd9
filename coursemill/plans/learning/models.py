"""Classification and regression models over token features, trained and applied in Spark."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.functions.columns import ColumnLike, all_not_null, as_column, total
from coursemill.functions.text import words
from coursemill.operators.lookup import enrich
from coursemill.workspace import materialize

NUM_FEATURES = 2**15

# Jelinek-Mercer smoothing: weight of the global token distribution in each label's distribution.
SMOOTHING = 0.05

# Sentinel token added to every row. Tokenising text can never produce it.
_ALL_ROWS_TOKEN = ""


def build_feature_tokens(text: ColumnLike, **categories: ColumnLike) -> Column:
    """Return the distinct words of ``text`` plus a ``name=value`` token per non-null category."""
    category_tokens = (
        F.concat(F.lit(f"{name}="), as_column(value).cast("string"))
        for name, value in categories.items()
    )
    return F.array_union(words(text), F.array_compact(F.array(*category_tokens)))


def hash_tokens(df: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Hash the ``tokens`` column into a ``features`` vector of term frequencies."""
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features
    ).transform(df)


@dataclass(frozen=True)
class TokenClassifier:
    """Naive Bayes over ``tokens``, stored as a DataFrame to support any number of labels.

    Token probabilities are smoothed towards their global frequency, so a token has the same weight
    for every label it never occurred with. ``evidence`` only needs the observed token-label pairs.
    """

    evidence: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, label_col: str) -> TokenClassifier:
        """Fit the classifier on rows with a non-null label."""
        tokens_df = df.where(all_not_null(label_col)).select(
            F.col(label_col).alias("label"), _explode_tokens()
        )
        counts_df = materialize(
            tokens_df.groupBy("token", "label").count(), "token-counts"
        )
        is_sentinel = F.col("token") == _ALL_ROWS_TOKEN
        label_totals_df = counts_df.groupBy("label").agg(
            total("count", is_sentinel).alias("label_rows"),
            total("count").alias("label_tokens"),
        )
        total_rows, total_tokens, majority_label = label_totals_df.agg(
            F.sum("label_rows"),
            F.sum("label_tokens"),
            F.max(F.struct("label_rows", "label")).label,
        ).first()
        token_freq_df = counts_df.groupBy("token").agg(
            (F.sum("count") / total_tokens).alias("overall")
        )
        pairs_df = enrich(
            enrich(counts_df, label_totals_df, ["label"], "inner"),
            token_freq_df,
            ["token"],
            "inner",
        )
        lift = F.col("count") / F.col("label_tokens") / F.col("overall")
        # Among labels without evidence only the most frequent can win, so score it for every row.
        evidence_df = pairs_df.where(
            ~is_sentinel | (F.col("label") == majority_label)
        ).select(
            "token",
            "label",
            (F.col("label_rows") / total_rows).alias("prior"),
            F.when(is_sentinel, 0)
            .otherwise(F.log1p(lift * (1 / SMOOTHING - 1)))
            .alias("evidence"),
        )
        return cls(materialize(evidence_df, "evidence"))

    def likeliest(self, df: DataFrame, id_col: str, group_col: str) -> DataFrame:
        """Predict the ``label`` with the highest mean probability (``chance``) for each group.

        The result is empty if there was no training data.
        """
        tokens_df = df.select(
            F.col(id_col).alias("row"),
            F.col(group_col).alias("group"),
            _explode_tokens(),
        )
        matched_df = enrich(tokens_df, self.evidence, ["token"], "inner")
        scores_df = matched_df.groupBy("row", "group", "label", "prior").agg(
            F.sum("evidence").alias("sum")
        )
        prior, row_window, group_window = F.col("prior"), *map(
            Window.partitionBy, ("row", "group")
        )
        # P(label) = prior * `floor` (the row's baseline) + `gain` (from token evidence).
        max_score = F.max("sum").over(row_window)
        scaled_df = scores_df.withColumns(
            {
                "floor": F.exp(-max_score),
                "gain": prior * (F.exp(F.col("sum") - max_score) - F.exp(-max_score)),
            }
        )
        normaliser = F.col("floor") + F.sum("gain").over(row_window)
        normalised_df = scaled_df.withColumns(
            {name: F.col(name) / normaliser for name in ("floor", "gain")}
        )
        totals_df = normalised_df.groupBy("group", "label", "prior").agg(
            F.count("*").alias("rows"),
            F.sum("floor").alias("floor"),
            F.sum("gain").alias("gain"),
        )
        group_size, group_floor = (
            F.max(name).over(group_window) for name in ("rows", "floor")
        )
        mean_probability = F.round(
            (F.col("gain") + prior * group_floor) / group_size, 9
        )
        grouped = totals_df.withColumn("chance", mean_probability).groupBy(
            F.col("group").alias(group_col)
        )
        return grouped.agg(F.max(F.struct("chance", "label")).alias("best")).select(
            group_col, "best.*"
        )


def _explode_tokens() -> Column:
    return F.explode(F.array_append("tokens", _ALL_ROWS_TOKEN)).alias("token")


@dataclass(frozen=True)
class TokenRegressor:
    """Ridge regression on the log of a positive target, so token effects are multiplicative."""

    model: LinearRegressionModel | None

    @classmethod
    def fit(cls, df: DataFrame, target_col: str) -> TokenRegressor:
        """Fit the regressor on rows with a positive target."""
        training_df = df.where(F.col(target_col) > 0).select(
            "tokens", F.log(target_col).alias("label")
        )
        if training_df.isEmpty():
            return cls(None)
        regression = LinearRegression(regParam=1e-4, standardization=False, maxIter=20)
        return cls(regression.fit(hash_tokens(training_df)))

    def with_estimate(self, df: DataFrame) -> DataFrame:
        """Add the prediction as ``estimate``, which is null if there was no training data."""
        if self.model is None:
            return df.withColumn("estimate", F.lit(None).cast("double"))
        predictions_df = self.model.transform(hash_tokens(df))
        return predictions_df.select(*df.columns, F.exp("prediction").alias("estimate"))
