"""Save and load fitted models as small, versioned JSON documents."""

from dataclasses import asdict
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from oddsguard.sources.files import Folder

Model = TypeVar("Model")


def save_model(
    spark: SparkSession, path: str, model: Any, **quality: float | None
) -> None:
    """Save a model (a JSON-serialisable dataclass) and any quality metrics as a new version, keeping older ones."""
    folder = Folder(spark, path)
    document = {
        "kind": type(model).__name__,
        "model": asdict(model),
        "quality": quality,
    }
    version = _get_latest_version(folder) + 1
    while not folder.add_json(_version_file_name(version), document):
        version += 1


def load_model(spark: SparkSession, path: str, model_class: type[Model]) -> Model:
    """Load the latest version of the model at `path`."""
    folder = Folder(spark, path)
    document = folder.read_json(_version_file_name(_get_latest_version(folder)))
    if document is None or document["kind"] != model_class.__name__:
        raise FileNotFoundError(f"no {model_class.__name__} model is stored at {path}")
    return model_class(**document["model"])


def _version_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _get_latest_version(folder: Folder) -> int:
    stems = (name.removesuffix(".json") for name in folder.names())
    return max((int(stem) for stem in stems if stem.isdigit()), default=0)
