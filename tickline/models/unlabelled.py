"""Unsupervised models: route clustering and PCA-based anomaly detection on measurements."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.expressions import constant_array, is_finite
from tickline.functions.stations import station_array
from tickline.models.scaling import Scaling
from tickline.operators.events import first_ticks
from tickline.operators.measurements import Measurements
from tickline.sources.files import join
from tickline.sources.lake import PARQUET
from tickline.sources.tables import create_small_dataframe
from tickline.sources.workspace import materialize


def route_families(date_df: DataFrame, folder: str, n_clusters: int = 8) -> DataFrame:
    """Cluster products into route families by the stations they visit. Return `id, n_stations, family, distance`.

    K-means runs on the distinct station sets, weighted by product count. `distance` is the squared distance
    to the family's centroid. Each family's size and centroid are written to `folder`.
    """
    products, stations = first_ticks(date_df)
    visited = F.transform("first_ticks", lambda tick: tick.isNotNull().cast("byte"))
    products = materialize(
        products.filter(F.array_max("first_ticks").isNotNull()).select(
            "id", visited.alias("passed")
        )
    )
    if products.isEmpty():
        return create_small_dataframe(
            date_df.sparkSession,
            [],
            "id bigint, n_stations int, family int, distance double",
        )

    vector = array_to_vector(F.col("passed").cast("array<double>"))
    station_sets = materialize(
        products.groupBy("passed").agg(F.count("*").alias("products"))
    ).withColumn("features", vector)
    model = KMeans(
        k=n_clusters, weightCol="products", predictionCol="family", seed=1
    ).fit(station_sets)
    summary = (
        model.transform(station_sets)
        .groupBy("family")
        .agg(
            F.sum("products").alias("size"),
            station_array(stations).alias("stations"),
            vector_to_array(
                Summarizer.mean(F.col("features"), F.col("products").cast("double"))
            ).alias("mean_vector"),
        )
    )
    centroids = PARQUET.write(summary, join(folder, "families")).select(
        "family", "mean_vector"
    )
    # Safe to broadcast: there is only one centroid per family.
    clustered_df = model.transform(products.withColumn("features", vector)).join(
        F.broadcast(centroids), "family", "left"
    )
    return clustered_df.select(
        "id",
        F.size(F.array_remove("passed", 0)).alias("n_stations"),
        "family",
        _squared_norm(
            F.zip_with("passed", "mean_vector", lambda x, mean: x - mean)
        ).alias("distance"),
    )


def compute_anomaly_scores(
    measurements: Measurements, folder: str, n_components: int = 5
) -> DataFrame:
    """Return `id, n_values, score`, where `score` is the squared PCA reconstruction error of the standardised readings.

    Missing readings are imputed with the mean. The principal components and their explained variance
    ratios are written to `folder`.
    """
    spark = measurements.products.sparkSession
    names = measurements.names
    scaling = Scaling.of(measurements)
    n_values = F.size(F.filter("cells", is_finite)).alias("n_values")
    products = materialize(
        measurements.products.select(
            "id", n_values, scaling.standardized().alias("standardized")
        )
    )
    if not any(scaling.levels):
        return products.select("id", "n_values", F.lit(0.0).alias("score"))

    vectors = products.withColumn("features", array_to_vector("standardized"))
    model = PCA(
        k=min(n_components, len(names)), inputCol="features", outputCol="projected"
    ).fit(vectors)
    components = zip(
        model.explainedVariance.toArray().tolist(),
        model.pc.toArray().T.tolist(),
        strict=True,
    )
    components_df = create_small_dataframe(
        spark,
        [
            (index, variance_ratio, loadings)
            for index, (variance_ratio, loadings) in enumerate(components, 1)
        ],
        "component int, explained_variance double, loadings array<double>",
    )
    PARQUET.write(
        components_df.withColumn("columns", constant_array(names, "string")),
        join(folder, "components"),
    )
    squared_error = _squared_norm(F.col("standardized")) - _squared_norm(
        vector_to_array("projected")
    )
    return model.transform(vectors).select(
        "id", "n_values", F.greatest(squared_error, F.lit(0.0)).alias("score")
    )


def _squared_norm(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)
