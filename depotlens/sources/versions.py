"""Numbered JSON manifests that describe a folder's contents, enabling atomic updates."""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import SparkSession

from depotlens.sources.files import Location


def read_latest_version(spark: SparkSession, folder: str) -> dict:
    """Return the latest manifest, or an empty dict if none exists. Older ones may be pruned."""
    names = Location(spark, f"{folder}/_versions").names()
    versions = [
        int(match[1]) for name in names if (match := re.fullmatch(r"(\d+)\.json", name))
    ]
    if not versions:
        return {}
    return json.loads(
        Location(spark, f"{folder}/_versions/{max(versions)}.json").read_text()
    )


def publish_version(spark: SparkSession, folder: str, manifest: dict) -> None:
    """Commit a manifest under its ``number``. Fails if another writer committed that version."""
    temp_file = Location(spark, f"{folder}/_draft-{uuid.uuid4().hex}.json")
    temp_file.write_text(json.dumps(manifest))
    temp_file.rename_to(
        Location(spark, f"{folder}/_versions/{manifest['number']}.json")
    )
