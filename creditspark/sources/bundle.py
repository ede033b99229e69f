"""Model bundles: fitted preprocessing, classifiers, explainer tables, reason
mapper and policy thresholds in one versioned folder with an MD5 manifest.

Everything is written with Spark writers, so the bundle can live on any
shared file system; checksums come from a ``binaryFile`` scan of the folder.
Loading verifies the version, the presence of every part and every checksum
before anything is used for scoring.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.ml.classification import (GBTClassificationModel, LogisticRegressionModel,
                                       RandomForestClassificationModel)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.operators.explain import LinearTerms, TreeEnsemble
from creditspark.operators.models import FittedModel
from creditspark.operators.preprocess import Preprocessor

BUNDLE_VERSION = "1.0.0"
REQUIRED_PARTS = ("preprocessor", "model", "explainer", "reason_mapper", "policy")
MODEL_LOADERS = {"champion": GBTClassificationModel, "forest": RandomForestClassificationModel,
                 "baseline": LogisticRegressionModel}


class BundleError(RuntimeError):
    """A bundle cannot be used: wrong version, missing part or checksum mismatch."""


@dataclass
class Bundle:
    version: str
    model: FittedModel
    explainer: TreeEnsemble | LinearTerms | None
    reason_mapper: dict[str, str]
    policy: dict[str, float] = field(default_factory=dict)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r[0] for r in spark.read.text(path).collect())


def _explainer_rows(e: TreeEnsemble):
    return [(int(i), int(e.left[i]), int(e.right[i]), int(e.feature[i]), float(e.threshold[i]), float(e.value[i]),
             float(e.cover[i])) for i in range(len(e.left))]


def checksums(spark: SparkSession, root: str, exclude: tuple[str, ...] = ("manifest",)) -> DataFrame:
    """``(file, md5)`` of every file under ``root`` (paths relative to it)."""
    base = root.rstrip("/").split("/")[-1]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select(F.regexp_extract("path", rf".*/{re.escape(base)}/(.*)$", 1).alias("file"),
                     F.md5("content").alias("md5")))
    for part in exclude:
        files = files.where(~F.col("file").startswith(part + "/"))
    return files


def save_bundle(spark: SparkSession, path: str, model: FittedModel, explainer: TreeEnsemble | LinearTerms | None,
                reason_mapper: dict[str, str], policy: dict[str, float] | None = None,
                version: str = BUNDLE_VERSION) -> str:
    """Write the bundle folder and its manifest; returns ``path``."""
    path = path.rstrip("/")
    write_text(spark, f"{path}/preprocessor", model.preprocessor.to_json())
    for i, m in enumerate(model.members):
        m.write().overwrite().save(f"{path}/model/member_{i}")
    meta = {"model_key": model.model_key, "members": len(model.members), "params": model.params}
    write_text(spark, f"{path}/model_meta", json.dumps(meta))
    if isinstance(explainer, LinearTerms):
        write_text(spark, f"{path}/explainer/meta", json.dumps(asdict(explainer)))
    elif explainer is not None:
        spark.createDataFrame(_explainer_rows(explainer),
                              "node int, left int, right int, feature int, threshold double, value double, "
                              "cover double").coalesce(1).write.mode("overwrite").parquet(f"{path}/explainer/nodes")
        write_text(spark, f"{path}/explainer/meta", json.dumps(
            {"roots": [int(r) for r in explainer.roots], "n_features": explainer.n_features,
             "output": explainer.output}))
    write_text(spark, f"{path}/reason_mapper", json.dumps(list(reason_mapper.items())))
    write_text(spark, f"{path}/policy", json.dumps(policy or {}))
    sums = checksums(spark, path).collect()
    manifest = {"version": version, "files": {r["file"]: r["md5"] for r in sums}}
    write_text(spark, f"{path}/manifest", json.dumps(manifest, sort_keys=True))
    return path


def verify_bundle(spark: SparkSession, path: str, expected_version: str = BUNDLE_VERSION) -> dict:
    """Raise :class:`BundleError` unless version, parts and checksums all match."""
    path = path.rstrip("/")
    try:
        manifest = json.loads(read_text(spark, f"{path}/manifest"))
    except Exception as exc:  # no manifest: the folder is not a bundle
        raise BundleError(f"no readable manifest in {path}") from exc
    if manifest.get("version") != expected_version:
        raise BundleError(f"bundle version {manifest.get('version')!r} != expected {expected_version!r}")
    listed = spark.createDataFrame(sorted(manifest["files"].items()), "file string, md5 string")
    actual = checksums(spark, path)
    try:
        bad = (listed.join(actual.withColumnRenamed("md5", "actual"), on="file", how="full_outer")
               .where(F.col("md5").isNull() | F.col("actual").isNull() | (F.col("md5") != F.col("actual")))
               .select("file").limit(20).collect())
    except Exception as exc:  # the file system refused a corrupted file
        raise BundleError(f"bundle {path} has unreadable or corrupted files") from exc
    if bad:
        raise BundleError(f"bundle checksum mismatch or missing/extra files: {[r[0] for r in bad]}")
    present = {f.split("/")[0] for f in manifest["files"]}
    missing = [p for p in REQUIRED_PARTS if p not in present]
    if missing:
        raise BundleError(f"bundle lacks required parts: {missing}")
    return manifest


def load_bundle(spark: SparkSession, path: str, expected_version: str = BUNDLE_VERSION) -> Bundle:
    """Verify, then load a bundle for scoring."""
    manifest = verify_bundle(spark, path, expected_version)
    path = path.rstrip("/")
    pre = Preprocessor.from_json(read_text(spark, f"{path}/preprocessor"))
    meta = json.loads(read_text(spark, f"{path}/model_meta"))
    loader = MODEL_LOADERS[meta["model_key"]]
    members = [loader.load(f"{path}/model/member_{i}") for i in range(int(meta["members"]))]
    fitted = FittedModel(meta["model_key"], pre, members, meta.get("params", {}))
    emeta = json.loads(read_text(spark, f"{path}/explainer/meta"))
    explainer = LinearTerms(**emeta) if "weights" in emeta else None
    if emeta.get("roots"):
        nodes = spark.read.parquet(f"{path}/explainer/nodes").orderBy("node").toPandas()
        explainer = TreeEnsemble(roots=emeta["roots"], left=nodes["left"].to_numpy(),
                                 right=nodes["right"].to_numpy(), feature=nodes["feature"].to_numpy(),
                                 threshold=nodes["threshold"].to_numpy(dtype=float),
                                 value=nodes["value"].to_numpy(dtype=float),
                                 cover=nodes["cover"].to_numpy(dtype=float),
                                 n_features=int(emeta["n_features"]), output=emeta["output"])
    mapper = dict(json.loads(read_text(spark, f"{path}/reason_mapper")))
    policy = json.loads(read_text(spark, f"{path}/policy"))
    return Bundle(manifest["version"], fitted, explainer, mapper, policy)


def publish_bundle(spark: SparkSession, root: str, *parts, version: str = BUNDLE_VERSION) -> str:
    """Save a bundle (``parts`` as for :func:`save_bundle`) in a folder of its own under ``root`` and point readers to it.

    The pointer is written last, when the bundle is whole and its checksums
    hold.  Readers that ask :func:`published_bundle` thus never meet half a
    bundle: until then, and if the save fails, they get the one before.
    """
    name = uuid.uuid4().hex
    path = save_bundle(spark, f"{root}/bundles/{name}", *parts, version=version)
    verify_bundle(spark, path, version)
    pointer = spark.range(1).select(F.lit(name).alias("bundle"), F.current_timestamp().alias("published_at"))
    pointer.coalesce(1).write.mode("append").parquet(f"{root}/published")
    return path


def published_bundle(spark: SparkSession, root: str) -> str:
    """The folder of the bundle that was published last."""
    try:
        last = spark.read.schema("bundle string, published_at timestamp").parquet(f"{root}/published").orderBy(F.desc("published_at")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    if last is None:
        raise BundleError(f"no bundle is published in {root}")
    return f"{root}/bundles/{last['bundle']}"


__all__ = ["Bundle", "BundleError", "load_bundle", "publish_bundle", "published_bundle", "save_bundle", "verify_bundle"]
