"""Identify obsolete warehouse folders. Deleting them is left to the storage owner."""

from collections import defaultdict

from stakewatch.sinks.folders import Folder
from stakewatch.sinks.timed import RELEASED, released_folders

# Retain the latest version for new reads and the previous version for in-flight reads.
_RETAINED_VERSIONS = 2


def find_superseded_folders(warehouse: Folder) -> list[str]:
    """Return paths no job will read again: expired table versions and journal hours consumed by all streams."""
    generations = _get_ancestor_paths(
        warehouse.find("{*,*/*}/generation=*/batch_id=*/_SUCCESS"), 2
    )
    builds = _get_ancestor_paths(
        warehouse.find("*/build=*/generation=*/batch_id=*/_SUCCESS"), 3
    )
    batch_paths = _get_ancestor_paths(
        warehouse.find("*/{progress,staged}/batch_id=*/_SUCCESS"), 1
    )
    expired_builds = _find_expired_versions(builds)
    expired_generations = [
        path
        for path in _find_expired_versions(generations)
        if path.rpartition("/")[0] not in expired_builds
    ]
    journals = sorted(_get_ancestor_paths(warehouse.find(f"*/*/{RELEASED}"), 1))
    consumed_hours = [
        path
        for journal in journals
        for path in released_folders(Folder(warehouse.spark, journal))
    ]
    return [
        *expired_builds,
        *expired_generations,
        *_find_expired_versions(batch_paths),
        *consumed_hours,
    ]


def _get_ancestor_paths(paths: list[str], levels: int) -> set[str]:
    return {path.rsplit("/", levels)[0] for path in paths}


def _find_expired_versions(paths: set[str]) -> list[str]:
    versions = defaultdict(list)
    for path in paths:
        prefix, _, version = path.rpartition("=")
        versions[prefix].append(int(version))
    return [
        f"{prefix}={version}"
        for prefix in sorted(versions)
        for version in sorted(versions[prefix])[:-_RETAINED_VERSIONS]
    ]
