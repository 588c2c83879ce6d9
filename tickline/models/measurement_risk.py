"""Failure probability model based on a product's readings, categorical codes and station times."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.clock import PLANT_CLOCK, Clock, shift_name
from tickline.functions.expressions import constant_array, is_finite
from tickline.functions.stations import Station
from tickline.models.evaluation import is_held_out
from tickline.models.scaling import Scaling
from tickline.models.scorecard import Scorecard
from tickline.operators.events import first_ticks
from tickline.operators.joins import force_sort_merge_join
from tickline.operators.measurements import Measurements
from tickline.operators.wide import Folded
from tickline.sources.workspace import materialize


@dataclass(frozen=True)
class Products:
    """The three wide tables joined on id, with one row of arrays per id in the numeric table."""

    measurements: Measurements
    code_names: list[str]
    stations: list[Station]

    @classmethod
    def of(
        cls, numeric_df: DataFrame, categorical_df: DataFrame, date_df: DataFrame
    ) -> "Products":
        measurements = Measurements.of(numeric_df)
        codes = Folded.of(categorical_df).once_per_id()
        ticks_df, stations = first_ticks(date_df)
        joined_df = measurements.products
        for right_df in (codes.rows.selectExpr("id", "cells AS codes"), ticks_df):
            joined_df = joined_df.join(force_sort_merge_join(right_df), "id", "left")
        return cls(
            Measurements(materialize(joined_df), measurements.names),
            codes.names,
            stations,
        )

    def examples(self, scaling: Scaling, clock: Clock = PLANT_CLOCK) -> DataFrame:
        """Build the model features for each product.

        `numbers` holds the standardised readings and the log cycle time. `terms` holds the categorical features:
        stations, shifts, days, missing readings and codes.
        """
        if self.measurements.names != scaling.names:
            raise ValueError(
                "The products' measurement columns aren't those that the model was learned on"
            )
        ticks = F.coalesce("first_ticks", F.array())
        station_names = constant_array(
            (f"l{line}_s{station}" for line, station in self.stations), "string"
        )
        visits = F.filter(
            F.arrays_zip(station_names.alias("place"), ticks.alias("tick")),
            lambda x: x["tick"].isNotNull(),
        )

        def build_visit_terms(visit: Column) -> Column:
            return F.array(
                F.concat(F.lit("passed:"), visit["place"]),
                F.concat(
                    F.lit("shift:"),
                    visit["place"],
                    F.lit("="),
                    shift_name(clock.hour_of_day(visit["tick"])),
                ),
                F.concat(
                    F.lit("day:"),
                    visit["place"],
                    F.lit("="),
                    clock.day_index(visit["tick"]).cast("string"),
                ),
            )

        def build_missing_term(cell: Column, sensor: Column) -> Column:
            is_visited = F.get(ticks, sensor["at"]).isNotNull()
            return F.when(
                is_visited & (cell.isNull() | ~is_finite(cell)), sensor["term"]
            )

        sensors = F.arrays_zip(
            self.measurements.station_positions(self.stations).alias("at"),
            constant_array(
                (f"missing:{name}" for name in scaling.names), "string"
            ).alias("term"),
        )
        prefixes = constant_array(
            (f"code:{name}=" for name in self.code_names), "string"
        )
        code_terms = F.zip_with(
            prefixes,
            F.coalesce("codes", F.array()),
            lambda prefix, code: F.concat(prefix, code),
        )
        missing_terms = F.zip_with("cells", sensors, build_missing_term)
        terms = F.array_compact(
            F.concat(
                F.flatten(F.transform(visits, build_visit_terms)),
                missing_terms,
                code_terms,
            )
        )
        log_cycle_minutes = F.log1p(
            F.zeroifnull(clock.minutes(F.array_max(ticks) - F.array_min(ticks)))
        )
        numeric_features = F.array_append(scaling.standardized(), log_cycle_minutes)
        features_df = self.measurements.products.withColumns(
            {"numbers": numeric_features, "terms": terms}
        )
        return features_df.drop("cells", "codes", "first_ticks")


def prepare_examples(
    products: Products, folder: str, train_filter: Column, max_z_score: float = 4.0
) -> tuple[DataFrame, list[str]]:
    """Fit and save the scaling on the training set. Return examples for all products and the numeric feature names.

    Readings are clipped to `max_z_score` standard deviations from the mean so that one outlier can't dominate a score.
    """
    products_df = products.measurements.products
    names = products.measurements.names
    scaling = Scaling.without_outliers(
        Measurements(products_df.filter(train_filter), names)
    )
    replace(scaling, limit=max_z_score).save(products_df.sparkSession, folder)
    examples = materialize(
        products.examples(Scaling.load(products_df.sparkSession, folder))
    )
    return examples, [*(f"reading:{name}" for name in names), "cycle:log_minutes"]


def fit(
    products: Products, folder: str, max_z_score: float = 4.0
) -> tuple[Scorecard, DataFrame]:
    """Run `prepare_examples`, train on the products that aren't held out, and save the model to `folder`.

    Return the saved scorecard and the examples for all products.
    """
    examples, feature_names = prepare_examples(
        products, folder, ~is_held_out(), max_z_score
    )
    Scorecard.fit(examples, feature_names).save(examples.sparkSession, folder)
    return Scorecard.load(examples.sparkSession, folder), examples


def score(products: Products, folder: str) -> DataFrame:
    """Return `id, score` for labelled or unlabelled products, using the model saved by `fit`."""
    spark = products.measurements.products.sparkSession
    examples = products.examples(Scaling.load(spark, folder))
    return Scorecard.load(spark, folder).with_score(examples).select("id", "score")
