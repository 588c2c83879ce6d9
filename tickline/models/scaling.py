"""Z-score standardisation for sensors with different units and offsets."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions.expressions import constant_array, is_finite
from tickline.operators.measurements import Measurements
from tickline.sources.files import Files, join


@dataclass(frozen=True)
class Scaling:
    """Per-sensor mean and sample standard deviation, or None for a sensor with fewer than two distinct readings.

    If `limit` is set, readings are clipped to that many standard deviations from the mean.
    """

    names: list[str]
    levels: list[dict[str, float] | None]
    limit: float | None = None

    @classmethod
    def of(cls, measurements: Measurements) -> "Scaling":
        return cls._of_readings(measurements.readings(), measurements.names)

    @classmethod
    def without_outliers(
        cls, measurements: Measurements, sigmas: float = 3.0
    ) -> "Scaling":
        """Fit with one pass of sigma clipping so that outliers don't inflate the standard deviation."""
        initial_stats = cls.of(measurements)._levels()[F.col("sensor")]
        is_inlier = (
            F.abs(F.col("reading") - initial_stats["mean"])
            <= sigmas * initial_stats["std"]
        )
        return cls._of_readings(
            measurements.readings().filter(is_inlier), measurements.names
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        Files(spark).write_json(join(folder, "scaling.json"), asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Scaling":
        return cls(**Files(spark).read_json(join(folder, "scaling.json")))

    def standardized(self) -> Column:
        """Return a product's `cells` as z-scores, with 0 where the z-score is undefined."""

        def standardize(value: Column, stats: Column) -> Column:
            z_score = (value - stats["mean"]) / stats["std"]
            clipped = (
                F.greatest(F.least(z_score, F.lit(self.limit)), F.lit(-self.limit))
                if self.limit
                else z_score
            )
            return F.when(is_finite(value) & stats.isNotNull(), clipped).otherwise(0.0)

        return F.zip_with("cells", self._levels(), standardize)

    def _levels(self) -> Column:
        return constant_array(self.levels, "struct<mean:double,std:double>")

    @classmethod
    def _of_readings(cls, readings: DataFrame, names: list[str]) -> "Scaling":
        stats_expr = F.struct(
            F.avg("reading").alias("mean"), F.stddev("reading").alias("std")
        )
        stats_df = readings.groupBy("sensor").agg(
            F.when(F.min("reading") < F.max("reading"), stats_expr)
        )
        stats_by_sensor = {
            sensor: stats.asDict()
            for sensor, stats in stats_df.collect()
            if stats and stats.std > 0
        }
        return cls(names, [stats_by_sensor.get(sensor) for sensor in range(len(names))])
