"""Versioned storage of model tables and the scalers they were trained with."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, localtimestamp
from pyspark.sql.types import StructType

from nightbook.sources.commits import CommitLog
from nightbook.sources.files import StoragePath
from nightbook.sources.parquet import scan_parquet


class ModelStore:
    """A store of immutable, numbered versions, each with one shared model or one model per series.

    A version becomes visible only after all of its files are written.
    """

    def __init__(self, root: StoragePath):
        self.root = root
        self._log = CommitLog(root)

    def versions(self) -> list[int]:
        """Return the saved version numbers in ascending order."""
        return self._log.numbers()

    def resolve(self, version: int | None = None) -> int:
        """Validate and return ``version``, or return the highest saved version if it is omitted."""
        saved_versions = self.versions()
        if not saved_versions:
            raise LookupError(f"No model is saved in {self.root}")
        if version is not None and version not in saved_versions:
            raise LookupError(
                f"Unknown model version {version}; {self.root} holds {saved_versions}"
            )
        return saved_versions[-1] if version is None else version

    def save(
        self,
        models_df: DataFrame,
        scaler: DataFrame | None = None,
        version: int | None = None,
        label: str | None = None,
    ) -> int:
        """Save a new version (default: the next in sequence) and return its number."""
        version = max(self.versions(), default=0) + 1 if version is None else version
        self._require_new([version])
        timestamped_df = models_df.select(localtimestamp().alias("saved_at"), "*")
        tables = {
            "models": models_df if "saved_at" in models_df.columns else timestamped_df,
            "scaler": scaler,
        }
        commit = {"label": label}
        for name, df in tables.items():
            if df is not None:
                data_dir = self._log.new_folder()
                output_df = df.drop("model_version")
                output_df.write.parquet((self.root / data_dir).uri)
                commit[name] = {
                    "folder": data_dir,
                    "schema": output_df.schema.jsonValue(),
                }
        self._log.commit(version, commit)
        return version

    def save_all(self, models_df: DataFrame) -> None:
        """Save each ``model_version`` in ``models_df`` as that version, in one partitioned write."""
        versions = [
            row[0] for row in models_df.select("model_version").distinct().collect()
        ]
        self._require_new(versions)
        data_dir = self._log.new_folder()
        models_df.write.parquet((self.root / data_dir).uri, partitionBy="model_version")
        schema = models_df.drop("model_version").schema.jsonValue()
        for version in versions:
            models_entry = {
                "folder": f"{data_dir}/model_version={version}",
                "schema": schema,
            }
            self._log.commit(version, {"label": None, "models": models_entry})

    def load(self, version: int | None = None) -> DataFrame:
        """Load the models saved as ``version`` (default: latest)."""
        version = self.resolve(version)
        version_col = lit(version).cast("long").alias("model_version")
        return self._table(version, "models").select(version_col, "*")

    def load_all(self) -> DataFrame:
        """Load the models from all versions."""
        self.resolve()
        return reduce(DataFrame.unionByName, map(self.load, self.versions()))

    def load_scaler(self, version: int | None = None) -> DataFrame:
        """Load the scaler saved with ``version`` (default: latest)."""
        return self._table(self.resolve(version), "scaler")

    def label(self, version: int | None = None) -> str | None:
        """Return the label saved with ``version`` (default: latest)."""
        return self._log.read(self.resolve(version))["label"]

    def _table(self, version: int, name: str) -> DataFrame:
        entry = self._log.read(version).get(name)
        if entry is None:
            raise LookupError(f"Model version {version} was saved without a {name}")
        uri = (self.root / entry["folder"]).uri
        return scan_parquet(self.root.spark, uri, StructType.fromJson(entry["schema"]))

    def _require_new(self, versions: list[int]) -> None:
        if existing_versions := sorted(set(versions) & set(self.versions())):
            raise FileExistsError(
                f"Model versions {existing_versions} are already saved in {self.root}"
            )
