"""The first stage of every model pipeline: encode feature columns as a vector, using training-set statistics."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, expr

from retrolens.functions.columns import as_double, double_literal, quoted
from retrolens.operators.preprocessing import Categories, ColumnSummary, one_hot

ENCODED = "_features"

# Above this many categories, MLlib vectors use a sparse representation.
MOST_DENSE_CATEGORIES = 64


class FeatureEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Imputes and scales numeric columns and one-hot encodes categorical ones. Unseen categories become zeros.

    Each position in the encoded feature vector is called a slot.
    """

    numeric = Param(
        Params._dummy(),
        "numeric",
        "name, fill value, centre and spread of each numeric column",
    )
    categories = Param(
        Params._dummy(),
        "categories",
        "pairs of a categorical column and its categories",
    )
    as_vector = Param(
        Params._dummy(),
        "as_vector",
        "whether the output is an MLlib vector and not an array",
    )

    @classmethod
    def plain(cls, numeric: Sequence[str], categories: Categories) -> FeatureEncoder:
        """Create an encoder that outputs an array with numeric values unscaled and missing values as NaN."""
        passthrough = [(name, None, 0.0, 1.0) for name in numeric]
        return cls()._set(
            numeric=passthrough, categories=list(categories.items()), as_vector=False
        )

    @classmethod
    def scaled(
        cls,
        summaries: Mapping[str, ColumnSummary],
        categories: Categories,
        scaler: str,
        as_vector: bool = True,
    ) -> FeatureEncoder:
        """Create an encoder that imputes the column mean and then applies ``scaler``. MLlib requires ``as_vector``."""
        scaling = [
            (name, summary.mean, *summary.centre_and_spread(scaler))
            for name, summary in summaries.items()
        ]
        return cls()._set(
            numeric=scaling, categories=list(categories.items()), as_vector=as_vector
        )

    def narrowed(self, features: Collection[str]) -> FeatureEncoder:
        """Return an encoder restricted to ``features``, preserving slot order."""
        filtered_params = {
            param.name: [
                entry for entry in self.getOrDefault(param) if entry[0] in features
            ]
            for param in (self.numeric, self.categories)
        }
        return FeatureEncoder()._set(
            as_vector=self.getOrDefault(self.as_vector), **filtered_params
        )

    def slots(self) -> list[str]:
        """Return the source column of each slot."""
        one_hot_sources = [
            name for name, values in self.getOrDefault(self.categories) for _ in values
        ]
        return [
            *(name for name, *_ in self.getOrDefault(self.numeric)),
            *one_hot_sources,
        ]

    def slot_names(self) -> list[str]:
        """Return each slot's name: the numeric column name, ``<column>=<category>``, or ``<column> missing``."""
        one_hot_names = [
            f"{name} missing" if value is None else f"{name}={value}"
            for name, values in self.getOrDefault(self.categories)
            for value in values
        ]
        return [*(name for name, *_ in self.getOrDefault(self.numeric)), *one_hot_names]

    def slots_of(self, features: Collection[str]) -> tuple[int, ...]:
        """Return the indices of the slots derived from ``features``."""
        return tuple(slot for slot, name in enumerate(self.slots()) if name in features)

    def features(self) -> list[str]:
        """Return the model's input columns."""
        return list(dict.fromkeys(self.slots()))

    def values(self) -> Column:
        """Return the encoded features as an array of doubles."""
        one_hot_arrays = [
            one_hot(name, values) for name, values in self.getOrDefault(self.categories)
        ]
        return concat(self._numbers(), *one_hot_arrays)

    def _numbers(self) -> Column:
        numeric_sql = ", ".join(
            _impute_and_scale_sql(*entry) for entry in self.getOrDefault(self.numeric)
        )
        return expr(f"CAST(array({numeric_sql}) AS array<double>)")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not self.getOrDefault(self.as_vector):
            return dataset.withColumn(ENCODED, self.values())
        num_numeric = len(self.getOrDefault(self.numeric))
        if len(self.slots()) - num_numeric <= MOST_DENSE_CATEGORIES:
            return dataset.select(
                "*", _to_sized_vector(self.values(), len(self.slots()), ENCODED)
            )
        # Each row sets one slot per categorical column, so count-vectorizing its categories gives a sparse vector.
        categories = self.getOrDefault(self.categories)
        token_exprs = [
            f"concat_ws('=', '{i}', CAST({quoted(name)} AS string))"
            for i, (name, _) in enumerate(categories)
        ]
        vocabulary = [
            f"{i}" if value is None else f"{i}={value}"
            for i, (_, values) in enumerate(categories)
            for value in values
        ]
        numeric_df = dataset.select(
            "*", _to_sized_vector(self._numbers(), num_numeric, "_numbers")
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "_words", "_flags"
        )
        vectorized_df = vectorizer.transform(
            numeric_df.withColumn("_words", array(*map(expr, token_exprs)))
        )
        assembler = VectorAssembler(
            inputCols=["_numbers", "_flags"] if num_numeric else ["_flags"],
            outputCol=ENCODED,
        )
        return assembler.transform(vectorized_df).drop("_numbers", "_words", "_flags")


def _to_sized_vector(values: Column, size: int, name: str) -> Column:
    return array_to_vector(values).alias(
        name, metadata={"ml_attr": {"num_attrs": size}}
    )


def _impute_and_scale_sql(
    name: str, fill_value: float | None, center: float, scale: float
) -> str:
    imputed_sql = f"coalesce({as_double(name)}, {double_literal(float('nan') if fill_value is None else fill_value)})"
    if (center, scale) == (0, 1):
        return imputed_sql
    return f"({imputed_sql} - {double_literal(center)}) / {double_literal(scale)}"
