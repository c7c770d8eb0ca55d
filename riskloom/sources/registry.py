"""Model registry backed by a folder's ``model_versions`` and ``model_trees`` tables."""

import secrets
from collections.abc import Sequence
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import Row, SparkSession

from riskloom.functions.applicant import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from riskloom.functions.sql import aggregate, text, string_literals
from riskloom.model import InputFeature, Model, Tree
from riskloom.runtime import collect_bounded, create_small_dataframe
from riskloom.sources import files
from riskloom.sources.tables import SCHEMAS, read_table, table_path

# Loaded models are sent to every task, so their size is capped.
MAX_VERSIONS = 1_000
MAX_TREES = 50_000

_NODE_PARTS = Tree._fields[1:]


class ModelNotFoundError(LookupError):
    """The registry is missing or has no usable version of the model."""


def new_id() -> int:
    """Generate a random id for a model, run or experiment."""
    return secrets.randbits(62)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the tables' timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def append_rows(
    spark: SparkSession, folder: str, name: str, rows: Sequence[Sequence]
) -> None:
    """Append a few rows to a table as a single file, so that the write is atomic."""
    df = create_small_dataframe(spark, rows, SCHEMAS[name])
    df.coalesce(1).write.mode("append").parquet(table_path(folder, name))


def _build_model(version: Row, tree_rows: Sequence[Row]) -> Model:
    inputs = tuple(InputFeature(*item) for item in version.inputs)
    label = f"Version {version.version} of '{version.model_name}'"
    if not {item.field for item in inputs} <= {
        *NUMERIC_FEATURES,
        *CATEGORICAL_FEATURES,
    }:
        raise ModelNotFoundError(f"{label} needs fields that applicants do not have.")
    feature_index = {item.feature: index for index, item in enumerate(inputs)} | {
        None: None
    }
    trees = tuple(
        Tree(row.tree_no, *(row[field] for field in _NODE_PARTS))._replace(
            feature=[feature_index[name] for name in row.feature]
        )
        for row in sorted(tree_rows, key=lambda row: row.tree_no)
    )
    if version.model_name.startswith("boosted") and not trees:
        raise ModelNotFoundError(f"{label} has no trees.")
    metadata = version.version, version.run_id
    return Model(version.model_name, version.intercept, inputs, trees, *metadata)


def _load_models_with_trees(
    spark: SparkSession, folder: str, versions: Sequence[Row]
) -> list[Model]:
    trees_by_model = {version.model_id: [] for version in versions}
    if versions and files.exists(spark, table_path(folder, "model_trees")):
        trees_df = (
            read_table(spark, folder, "model_trees")
            .where(f"model_id IN ({', '.join(map(str, trees_by_model))})")
            .selectExpr(
                "model_id", "tree_no", *(f"nodes.{field}" for field in _NODE_PARTS)
            )
        )
        for row in collect_bounded(trees_df, MAX_TREES, "trees to load"):
            trees_by_model[row.model_id].append(row)
    return [
        _build_model(version, trees_by_model[version.model_id]) for version in versions
    ]


def load_model(
    spark: SparkSession, folder: str, name: str, version: int | None = None
) -> Model:
    """Load a model version, defaulting to the latest."""
    if not files.exists(spark, table_path(folder, "model_versions")):
        raise ModelNotFoundError(f"There is no registry in {folder}.")
    versions = read_table(spark, folder, "model_versions").where(
        f"model_name = {text(name)}"
    )
    if version is not None:
        versions = versions.where(f"version = {version:d}")
    try:
        version_rows = versions.orderBy("version", "model_id", ascending=False).take(1)
        models = _load_models_with_trees(spark, folder, version_rows)
    except Py4JJavaError as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        raise ModelNotFoundError(f"The registry in {folder} cannot be read.") from error
    if not models:
        raise ModelNotFoundError(
            f"The registry in {folder} has no such version of '{name}'."
        )
    return models[0]


def load_all_models(spark: SparkSession, folder: str) -> list[Model]:
    """Load every registered version."""
    versions = read_table(spark, folder, "model_versions")
    return _load_models_with_trees(
        spark, folder, collect_bounded(versions, MAX_VERSIONS, "model versions")
    )


def load_version_history(
    spark: SparkSession, folder: str, name: str
) -> list[tuple[datetime, Model]]:
    """Load every version of a model in ascending order, with its registration time."""
    matching = read_table(spark, folder, "model_versions").where(
        f"model_name = {text(name)}"
    )
    versions = collect_bounded(
        matching.orderBy("version", "model_id"), MAX_VERSIONS, "model versions"
    )
    if not versions:
        raise ModelNotFoundError(
            f"The registry in {folder} has no version of '{name}'."
        )
    return list(
        zip(
            (row.registered_at for row in versions),
            _load_models_with_trees(spark, folder, versions),
        )
    )


def get_latest_versions(
    spark: SparkSession, folders: Sequence[str], names: Sequence[str]
) -> dict:
    """Return each model's latest version number across the registries, or 0 if it has none."""
    latest = dict.fromkeys(names, 0)
    for folder in folders:
        if files.exists(spark, table_path(folder, "model_versions")):
            versions = read_table(spark, folder, "model_versions")
            matching = versions.where(f"model_name IN ({string_literals(names)})")
            for name, version in aggregate(
                matching, ["model_name"], "max(version)"
            ).collect():
                latest[name] = max(latest[name], version)
    return latest


def _node_records(model: Model, tree: Tree) -> list[dict]:
    names = [
        None if index is None else model.inputs[index].feature for index in tree.feature
    ]
    return [
        dict(zip(_NODE_PARTS, node)) for node in zip(*tree._replace(feature=names)[1:])
    ]


def register_models(
    spark: SparkSession,
    folder: str,
    by_run: Sequence[tuple[int, Model]],
    earlier: Sequence[str] = (),
) -> list[Model]:
    """Register each run's model as the next version of its name, and return the versioned models.

    Version numbers continue from the ``earlier`` registries, which are not modified. The version
    rows are written last and atomically, so a job that fails before then registers nothing.
    Concurrent writers are not supported.
    """
    if not by_run:
        return []
    latest = get_latest_versions(
        spark, [folder, *earlier], [model.name for _, model in by_run]
    )
    registered, version_rows, tree_rows = [], [], []
    for run_id, model in by_run:
        latest[model.name] += 1
        model_id, version, now = new_id(), latest[model.name], utc_now()
        inputs = [item._asdict() for item in model.inputs]
        version_rows.append(
            (model_id, model.name, version, run_id, now, model.intercept, inputs)
        )
        tree_rows += [
            (new_id(), model_id, t.number, _node_records(model, t)) for t in model.trees
        ]
        registered.append(model._replace(version=version, run_id=run_id))
    append_rows(spark, folder, "model_trees", tree_rows)
    append_rows(spark, folder, "model_versions", version_rows)
    return registered
