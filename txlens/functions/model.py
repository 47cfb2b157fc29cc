"""Saved logistic fraud models and their scoring expression.

A saved model is a set of rows ``(model_name, term, mean, std, coefficient)``: an
``(intercept)`` row and one row per input, each input standardised by its mean
and standard deviation. Loading reads one model's few rows (a bounded set: one per
known term); scoring is then a built-in column expression evaluated inside
Spark's generated code, with no Python in the data path:

    z = intercept + sum(coefficient * (x - mean) / std),  p = 1 / (1 + exp(-z))
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.functions.labels import amount_is_number
from txlens.functions.times import time_feature_columns, valid_time

INTERCEPT = "(intercept)"
# Inputs a saved model may use: the amount and the time features of the valid time.
INPUT_TERMS = ("tx_amount", "tx_day", "tx_day_of_week", "tx_hour", "tx_month_num")
TIME_TERMS = ("tx_day", "tx_day_of_week", "tx_hour", "tx_month_num")
# Models scored side by side in one pass over the transactions.
MAX_MODELS_PER_PASS = 64


@dataclass(frozen=True)
class Term:
    name: str
    mean: float
    std: float
    coefficient: float


@dataclass(frozen=True)
class LogisticModel:
    name: str
    intercept: float
    terms: tuple[Term, ...]

    @property
    def inputs(self) -> list[str]:
        return [t.name for t in self.terms]

    def margin(self, inputs: dict[str, Column]) -> Column:
        z = F.lit(float(self.intercept))
        for t in self.terms:
            z = z + F.lit(float(t.coefficient)) * (inputs[t.name].cast("double") - F.lit(float(t.mean))) / F.lit(
                float(t.std)
            )
        return z

    def probability(self, inputs: dict[str, Column]) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin(inputs)))

    def complete(self, inputs: dict[str, Column]) -> Column:
        """True when every input this model uses is present (amount numeric, time valid)."""
        ok = F.lit(True)
        for t in self.terms:
            x = inputs[t.name]
            ok = ok & (amount_is_number(x) if t.name == "tx_amount" else x.isNotNull())
        return ok

    def has_inputs(self, time_col: str = "tx_datetime", amount_col: str = "tx_amount") -> Column:
        """The same test on the raw columns, for filtering before inputs are derived.

        Filtering on derived inputs would be pushed below their projection and
        re-evaluate the time parse inside the filter.
        """
        ok = F.lit(True)
        if any(t.name == "tx_amount" for t in self.terms):
            ok = ok & amount_is_number(amount_col)
        if any(t.name in TIME_TERMS for t in self.terms):
            ok = ok & valid_time(time_col).isNotNull()
        return ok

    def scaled(self, inputs: dict[str, Column]) -> list[Column]:
        return [(inputs[t.name].cast("double") - F.lit(t.mean)) / F.lit(t.std) for t in self.terms]


INPUT_PREFIX = "__in_"


def model_inputs(amount_col: str = "tx_amount") -> dict[str, Column]:
    """References to the input columns that ``with_model_inputs`` adds."""
    inputs = {t: F.col(f"{INPUT_PREFIX}{t}") for t in TIME_TERMS}
    inputs["tx_amount"] = F.col(amount_col)
    return inputs


def with_model_inputs(df: DataFrame, time_col: str = "tx_datetime", parsed: bool = False) -> DataFrame:
    """Add every time input once per row (``__in_<term>``).

    The time text is parsed in one projection and the features are derived from
    that column, so the pattern check and parse run once per row however many
    models and terms use them.
    """
    t = F.col(time_col) if parsed else valid_time(time_col)
    with_time = df.withColumn(f"{INPUT_PREFIX}time", t)
    feats = time_feature_columns(F.col(f"{INPUT_PREFIX}time"))
    return with_time.withColumns({f"{INPUT_PREFIX}{name}": c for name, c in feats.items()})


def scorable(time_col: str = "tx_datetime", amount_col: str = "tx_amount") -> Column:
    """Rows that carry every input a model can use: a valid time and a numeric amount."""
    return valid_time(time_col).isNotNull() & amount_is_number(amount_col)


def _build(name: str, rows) -> LogisticModel:
    intercept = 0.0
    terms = []
    for r in rows:
        if r["term"] == INTERCEPT:
            intercept = float(r["coefficient"])
        elif r["term"] in INPUT_TERMS:
            if r["mean"] is None or r["std"] is None or r["std"] == 0:
                raise ValueError(f"model {name!r}: term {r['term']!r} needs a mean and a non-zero std")
            terms.append(Term(r["term"], float(r["mean"]), float(r["std"]), float(r["coefficient"])))
        else:
            raise ValueError(f"model {name!r} has an unknown term {r['term']!r}")
    return LogisticModel(name, intercept, tuple(sorted(terms, key=lambda t: t.name)))


def load_model(model_terms: DataFrame, model_name: str) -> LogisticModel:
    """Load one saved model; fails for a name that does not exist or has several fits."""
    found = load_models(model_terms.where(F.col("model_name") == model_name))
    if not found:
        raise ValueError(f"no saved model named {model_name!r}")
    return found[0]


def load_models(model_terms: DataFrame) -> list[LogisticModel]:
    """Load every saved model, ordered by name; fails if a name has several fits.

    A registry has a handful of rows per model, whatever the size of the data. Callers score
    many models in several passes, through ``chunks``.
    """
    by_name: dict[str, list] = {}
    for r in model_terms.select("model_name", "term", "mean", "std", "coefficient").distinct().toLocalIterator():
        by_name.setdefault(r["model_name"], []).append(r)
    for name, rows in by_name.items():
        if len({r["term"] for r in rows}) < len(rows):
            raise ValueError(f"several fits are saved under the name {name!r}")
    return [_build(name, by_name[name]) for name in sorted(by_name)]


def chunks(models: list[LogisticModel], size: int = MAX_MODELS_PER_PASS):
    for i in range(0, len(models), size):
        yield models[i : i + size]


def score_models(rows: DataFrame, models: list[LogisticModel], keep: list[str]) -> DataFrame:
    """One row per input row and model: ``keep`` columns, ``model_name`` and ``p``.

    All models are evaluated in the same pass over ``rows`` and exploded, so the
    transactions are read once per chunk of models, not once per model.
    """
    rows = with_model_inputs(rows)
    inputs = model_inputs()
    parts = []
    for group in chunks(models):
        per_model = F.array(
            *[
                F.struct(
                    F.lit(m.name).alias("model_name"),
                    F.when(m.complete(inputs), m.probability(inputs)).alias("p"),
                )
                for m in group
            ]
        )
        part = rows.select(*keep, F.inline(per_model)).where(F.col("p").isNotNull())
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_terms_frame(spark, model: LogisticModel) -> DataFrame:
    """A saved model as rows of the model-terms form."""
    rows = [(model.name, INTERCEPT, None, None, float(model.intercept))]
    rows += [(model.name, t.name, t.mean, t.std, t.coefficient) for t in model.terms]
    return spark.createDataFrame(rows, "model_name string, term string, mean double, std double, coefficient double")


def with_class_percentages(scored: DataFrame, probability: str = "probability") -> DataFrame:
    """From an MLlib ``probability`` vector: ``not_fraud`` and ``fraud`` on a 0-100 scale."""
    from pyspark.ml.functions import vector_to_array

    arr = vector_to_array(F.col(probability))
    return scored.withColumn("not_fraud", arr[0] * 100.0).withColumn("fraud", arr[1] * 100.0)


def with_fraud_probability(scored: DataFrame, probability: str = "probability") -> DataFrame:
    """From an MLlib ``probability`` vector: ``fraud_probability`` on a 0-1 scale."""
    from pyspark.ml.functions import vector_to_array

    return scored.withColumn("fraud_probability", vector_to_array(F.col(probability))[1])
