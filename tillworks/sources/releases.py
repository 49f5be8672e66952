"""Atomic publishing of data through versioned manifests.

A job writes to new folders and then commits a small numbered manifest that lists them. Readers
use the latest manifest, so partial writes are never visible and published data is never
overwritten. Each output folder supports one writer at a time.
"""

import json
from uuid import uuid4

from pyspark.sql import SparkSession

from tillworks.sources.files import Location


class ReleaseManifests:
    """The manifests of one output folder. `current` is the latest, or None if there are none."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = str(Location(spark, folder))
        self._manifests = Location(spark, f"{self.folder}/_releases")
        names = self._manifests.names()
        self._number = int(names[-1].removesuffix(".json")) if names else 0
        self.current = (
            json.loads((self._manifests / names[-1]).read_text()) if names else None
        )

    def new_part(self) -> str:
        """Generate a unique relative path for the next release's data, as stored in manifests."""
        return f"data-{self._number + 1:06d}-{uuid4().hex[:12]}"

    def path(self, part: str) -> str:
        """Resolve a part's path. A full URI refers to another folder's data and is kept as is."""
        return part if ":/" in part else f"{self.folder}/{part}"

    def publish(self, manifest: dict) -> None:
        """Commit `manifest` as the current version. Fails if another writer committed first."""
        target = self._manifests / f"{self._number + 1:012d}.json"
        target.create_text(json.dumps(manifest, ensure_ascii=False, indent=1))
        self._number += 1
        self.current = manifest
