"""Atomic output replacement using versioned manifests.

A job writes to new folders under a root, then commits by publishing a small numbered manifest that lists them.
Readers use the latest manifest, so they see the previous output until the new one is complete and never read
partial output from a failed run. Nothing is deleted, so running queries keep access to their data.

Each root supports only one writer at a time.
"""

import json
import re
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from playtally import files

_FOLDER_NAME_PATTERN = re.compile(r"(?P<number>\d{10})-\w+-[0-9a-f]{32}")


@dataclass(frozen=True)
class Manifest:
    """A snapshot of a root at read time. Version 0, with no content, means nothing has been published."""

    spark: SparkSession
    root: str
    number: int
    content: dict[str, Any]

    @classmethod
    def newest(cls, spark: SparkSession, root: str) -> "Manifest":
        """Load the latest manifest published under ``root``."""
        filename = files.find_last_matching_name(spark, f"{root}/_manifests", "*.json")
        if filename is None:
            return cls(spark, root, 0, {})
        version = int(filename.removesuffix(".json"))
        return cls(spark, root, version, files.read_json(spark, _path(root, version)))

    def new_folder_name(self, label: str) -> str:
        """Generate a unique folder name, relative to the root, for the next manifest version."""
        return f"{self.number + 1:010d}-{label}-{uuid.uuid4().hex}"

    def publish_next(self, content: dict[str, Any]) -> None:
        """Publish the next manifest version. Raises ``FileExistsError`` if another writer already did."""
        files.create_json(self.spark, _path(self.root, self.number + 1), content)


def list_unused_folders(spark: SparkSession, root: str) -> list[str]:
    """List superseded and orphaned folders that a retention policy can remove once readers finish.

    Folders with a higher version than the latest manifest are excluded, as they may belong to a running job.
    """
    manifest = Manifest.newest(spark, root)
    referenced = {
        match[0]
        for match in _FOLDER_NAME_PATTERN.finditer(json.dumps(manifest.content))
    }
    folder_matches = filter(
        None, map(_FOLDER_NAME_PATTERN.fullmatch, files.list_names(spark, root))
    )
    candidates = [
        match[0] for match in folder_matches if int(match["number"]) <= manifest.number
    ]
    return [f"{root}/{name}" for name in candidates if name not in referenced]


def _path(root: str, version: int) -> str:
    return f"{root}/_manifests/{version:010d}.json"
