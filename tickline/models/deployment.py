"""Selection of the failure model and its decision threshold, and batch scoring of raw exports."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions.expressions import constant_array
from tickline.models import measurement_risk
from tickline.models.encoding import Encoded, assign_fold
from tickline.models.evaluation import inspection_tradeoff, is_labelled
from tickline.models.measurement_risk import Products
from tickline.models.scorecard import Scorecard
from tickline.operators.labels import with_labels
from tickline.operators.wide import Folded, cell_columns
from tickline.parallel import run_concurrently
from tickline.sources.exports import ID, RESPONSE, Export, list_exports, parse_header
from tickline.sources.files import Files, join
from tickline.sources.lake import PARQUET, MissingInputs
from tickline.sources.reports import report
from tickline.sources.tables import DATASETS, NUMERIC
from tickline.sources.workspace import materialize_all

_DECISION_FILE = "decision.json"


def select_model(
    tables: dict[str, DataFrame],
    folder: str,
    evidence_thresholds: Sequence[float] = (2.0, 3.0),
    folds: int = 3,
) -> None:
    """Cross-validate a scorecard for each evidence threshold and save the best one.

    The best model is refit on all labelled products and saved with its scaling, its input columns and the decision
    threshold that maximizes the Matthews correlation coefficient (MCC) of the out-of-fold scores.
    """
    spark = tables[NUMERIC].sparkSession
    Files(spark).write_json(join(folder, _DECISION_FILE), None)
    products = Products.of(*(tables[dataset] for dataset in DATASETS))
    examples, feature_names = measurement_risk.prepare_examples(
        products, folder, is_labelled()
    )
    encoded = Encoded.of(examples, feature_names, folds)
    # Fit the folds sequentially so that the executors hold only one fold's vectors at a time.
    models_by_fold = [
        Scorecard.fit_each(encoded, evidence_thresholds, left_out)
        for left_out in range(folds)
    ]

    def evaluate_candidate(evidence: float, models: Sequence[Scorecard]) -> dict:
        out_of_fold = (
            model.with_score(examples.filter(assign_fold(folds) == fold))
            for fold, model in enumerate(models)
        )
        scores = (df.select("response", "score") for df in out_of_fold)
        tradeoff = inspection_tradeoff(
            reduce(DataFrame.union, scores), steps=200
        ).fillna(0.0, "mcc")
        best = tradeoff.orderBy(F.desc("mcc"), F.desc("threshold")).first()
        return {"evidence": evidence, "threshold": best.threshold, "mcc": best.mcc}

    trials = zip(evidence_thresholds, zip(*models_by_fold, strict=True), strict=True)
    candidates = run_concurrently(
        spark, *(partial(evaluate_candidate, *trial) for trial in trials)
    )
    chosen = max(candidates, key=lambda candidate: candidate["mcc"])
    Scorecard.fit_each(encoded, [chosen["evidence"]])[0].save(spark, folder)
    report(spark, folder, "selection", {"candidates": candidates, "chosen": chosen})
    columns = {dataset: cell_columns(table) for dataset, table in tables.items()}
    Files(spark).write_json(
        join(folder, _DECISION_FILE),
        {"threshold": chosen["threshold"], "columns": columns},
    )


def score_exports(
    spark: SparkSession, raw_dir: str, model_folder: str, out_folder: str
) -> DataFrame:
    """Write `id, response, score, threshold, flagged` for every Id in the exports, using only the saved model.

    Column names are matched case-insensitively, and mismatches are reported per header. Conflicting rows for an Id
    within a dataset are deduplicated by keeping the row whose `cells` array sorts last.
    """
    metadata = Files(spark).read_json(join(model_folder, _DECISION_FILE))
    files = list_exports(spark, raw_dir)
    if not metadata or not files:
        raise MissingInputs(
            f"No CSV file under {raw_dir}"
            if metadata
            else f"No finished model in {model_folder}"
        )
    exports = [Export.open(spark, files, dataset) for dataset in DATASETS]
    mismatches = [
        entry
        for export in exports
        for entry in _find_schema_mismatches(
            export, metadata["columns"][export.dataset]
        )
    ]
    report(spark, out_folder, "columns", {"mismatches": mismatches})

    parsed = [export.parsed().folded() for export in exports]
    parsed = [
        table.with_rows(df)
        for table, df in zip(parsed, materialize_all(*(table.rows for table in parsed)))
    ]
    ids = reduce(DataFrame.union, (table.rows.select("id") for table in parsed))
    aligned = (
        _align_to_training_schema(table, metadata["columns"][dataset], ids)
        for dataset, table in zip(DATASETS, parsed, strict=True)
    )
    scores = measurement_risk.score(Products.of(*aligned), model_folder)
    labels = (
        parsed[0].rows
        if "response" in parsed[0].rows.columns
        else ids.selectExpr("id", "int(NULL) AS response")
    )
    threshold = F.lit(metadata["threshold"])
    predictions = with_labels(scores, labels).select(
        "id",
        "response",
        "score",
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("flagged"),
    )
    return PARQUET.write(predictions, join(out_folder, "decisions"))


def _align_to_training_schema(
    table: Folded, training_cols: list[str], ids: DataFrame
) -> DataFrame:
    """Return a wide table with exactly the training columns and one row per id."""
    index_by_name = {name.lower(): index for index, name in enumerate(table.names)}
    positions = constant_array(
        (index_by_name.get(name.lower(), -1) for name in training_cols), "int"
    )
    df = (
        table.rows.unionByName(ids, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.max("cells").alias("cells"))
    )
    return (
        Folded(df, training_cols)
        .with_cells(F.transform(positions, lambda index: F.get("cells", index)))
        .unfold()
    )


def _find_schema_mismatches(export: Export, training_cols: list[str]) -> list[dict]:
    expected = {name.lower() for name in training_cols}
    mismatches = []
    for header, paths in export.layouts.items():
        actual = {
            name.lower() for name in parse_header(header) if name not in (ID, RESPONSE)
        }
        if actual != expected:
            mismatches.append(
                {
                    "files": paths,
                    "lacking": sorted(expected - actual),
                    "ignored": sorted(actual - expected),
                }
            )
    return mismatches
